SELECT *, count(*) OVER earlier > 0 AS is_update
FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM ticks)
WINDOW earlier AS (PARTITION BY symbol, price, volume ORDER BY msg_seq, pos
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY NOT is_update OR coalesce(ts > max(ts) OVER earlier, ts IS NOT NULL)
