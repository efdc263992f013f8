WITH standing AS (
    SELECT symbol, price, ts, lead(ts, 1, 9000000000000000) OVER (PARTITION BY symbol ORDER BY tick_order) AS until_ts
    FROM real_trades
),
hours AS (
    SELECT DISTINCT symbol, date_trunc('hour', event_time) AS hour_start, epoch_ms(hour_start) AS from_ts,
           from_ts + 3600000 AS to_ts
    FROM real_trades
)
SELECT h.symbol, hour_start, sum(least(until_ts, to_ts) - greatest(ts, from_ts))::BIGINT AS covered_ms,
       sum(price * (least(until_ts, to_ts) - greatest(ts, from_ts))) / covered_ms AS twap
FROM hours h JOIN standing s ON s.symbol = h.symbol AND ts < to_ts AND until_ts > from_ts
GROUP BY 1, 2
