WITH first_writes AS (SELECT stat_key, min(written_at) AS first_at FROM stat_writes GROUP BY ALL)
SELECT arrival_date, symbol, stat_name, count(*) AS lookups,
       count(*) FILTER (first_at IS NULL OR first_at > received_at) AS misses,
       make_timestamp(epoch_us(min(first_at))) AS first_written_at
FROM (SELECT *, unnest(['high', 'low', 'pc']) AS stat_name FROM complete_ticks)
LEFT JOIN first_writes ON stat_key = strftime(arrival_date, '%Y%m%d') || '-' || symbol || '-' || stat_name
GROUP BY ALL
HAVING misses > 0
