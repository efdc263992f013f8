WITH arrivals AS (
    SELECT symbol, greatest(0, max(ts) OVER earlier - ts) AS lateness
    FROM (SELECT DISTINCT * FROM ticks WHERE symbol IS NOT NULL AND ts >= 0)
    WINDOW earlier AS (PARTITION BY symbol ORDER BY msg_seq, pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT symbol, count(*) AS tick_count, count(*) FILTER (lateness > 0) AS late_ticks,
       count(*) FILTER (lateness > 60000) AS over_minute, count(*) FILTER (lateness > 3600000) AS over_hour,
       max(lateness) AS max_lateness_ms
FROM arrivals
GROUP BY symbol
