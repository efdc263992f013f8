WITH gaps AS (SELECT *, ts::HUGEINT - lag(ts) OVER (PARTITION BY symbol ORDER BY tick_order) AS gap FROM timed_trades)
SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS tick_count, sum(volume) AS volume,
       max(price) AS high, min(price) AS low
FROM (SELECT *, count(*) FILTER (gap > 30000) OVER (PARTITION BY symbol ORDER BY tick_order) AS burst_no FROM gaps)
GROUP BY symbol, burst_no
