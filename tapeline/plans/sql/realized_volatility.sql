WITH closes AS (
    SELECT trade_date, symbol, time_bucket(INTERVAL 5 MINUTE, event_time) AS slot,
           arg_max(price, tick_order) AS close_price
    FROM real_trades
    GROUP BY ALL
)
SELECT trade_date, symbol, count(step) AS return_count, sqrt(sum(step * step)) AS volatility
FROM (
    SELECT *, ln(close_price / lag(close_price) OVER (PARTITION BY trade_date, symbol ORDER BY slot)) AS step
    FROM closes
)
GROUP BY ALL
