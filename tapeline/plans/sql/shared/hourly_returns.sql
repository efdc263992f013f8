-- Log returns between the closes of consecutive hours.
WITH closes AS (
    SELECT symbol, date_trunc('hour', event_time) AS hour_start, arg_max(price, tick_order) AS close_price
    FROM real_trades
    GROUP BY ALL
)
SELECT c.symbol, c.hour_start, ln(c.close_price / p.close_price) AS log_return
FROM closes c JOIN closes p ON p.symbol = c.symbol AND p.hour_start + INTERVAL 1 HOUR = c.hour_start
