WITH used AS (
    SELECT symbol, volume, list_distinct(conditions) AS codes, sum(volume) OVER (PARTITION BY symbol) AS total
    FROM message_ticks
    WHERE symbol IS NOT NULL AND volume > 0 AND isfinite(volume)
)
SELECT symbol, condition_code, count(*) AS tick_count, sum(u.volume) AS volume,
       sum(u.volume) / max(total) AS volume_share
FROM (SELECT *, unnest(if(len(codes) > 0, codes, [NULL])) AS condition_code FROM used) u
GROUP BY symbol, condition_code
