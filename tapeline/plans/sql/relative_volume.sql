WITH hours AS (
    SELECT symbol, local_time::DATE AS trade_date, hour(local_time)::INTEGER AS local_hour, sum(volume) AS volume
    FROM (SELECT *, timezone('America/New_York', timezone('UTC', event_time)) AS local_time FROM real_trades)
    GROUP BY 1, 2, 3
)
SELECT h.*, count(p.volume)::INTEGER AS baseline_days, avg(p.volume) AS baseline_volume,
       h.volume / baseline_volume AS volume_ratio
FROM hours h
LEFT JOIN hours p ON p.symbol = h.symbol AND p.local_hour = h.local_hour AND h.trade_date - p.trade_date BETWEEN 1 AND 7
GROUP BY 1, 2, 3, 4
