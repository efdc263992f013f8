WITH trades AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, price, volume) = 1 AS is_kept
    FROM (SELECT DISTINCT symbol, price, volume, ts FROM complete_ticks WHERE volume > 0 AND isfinite(volume))
)
SELECT symbol, count(*) AS trade_count, count(*) FILTER (is_kept) AS kept_count, sum(volume) AS trade_volume,
       sum(volume) FILTER (is_kept) AS kept_volume, (trade_count - kept_count) / trade_count AS lost_share
FROM trades
GROUP BY symbol
