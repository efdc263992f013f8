WITH stepped AS (
    SELECT *, nullif(sign(price - lag(price) OVER (PARTITION BY symbol, trade_date ORDER BY tick_order)), 0) AS step
    FROM real_trades
),
sided AS (
    SELECT *, last_value(step IGNORE NULLS) OVER (PARTITION BY symbol, trade_date ORDER BY tick_order) AS side
    FROM stepped
)
SELECT symbol, date_trunc('hour', epoch_ms(ts)) AS hour_start, count(*) AS tick_count,
       count(*) FILTER (side = 1) AS buy_ticks, count(*) FILTER (side = -1) AS sell_ticks,
       coalesce(sum(volume) FILTER (side = 1), 0) AS buy_volume,
       coalesce(sum(volume) FILTER (side = -1), 0) AS sell_volume,
       (buy_volume - sell_volume) / nullif(buy_volume + sell_volume, 0) AS imbalance
FROM sided
GROUP BY symbol, hour_start
