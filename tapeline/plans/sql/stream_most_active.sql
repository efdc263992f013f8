WITH counts AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(back) AS window_start, symbol, count(*) AS tick_count
    FROM (SELECT *, unnest([0, 5, 10]) AS back FROM real_trades)
    GROUP BY ALL
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY tick_count DESC, symbol)::INTEGER AS place,
       symbol, tick_count
FROM counts
QUALIFY place <= 5
