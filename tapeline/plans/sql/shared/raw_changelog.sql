-- Every tick of the raw topic that was the latest of its trade on arrival, enriched for its day of arrival.
WITH winners AS (
    SELECT *, strftime(arrival_date, '%Y%m%d') || '-' || symbol AS prefix
    FROM decoded_ticks
    WHERE origin = 'raw' AND symbol IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL
    WINDOW earlier AS (PARTITION BY symbol, price, volume ORDER BY msg_seq, pos
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 0 OR coalesce(ts > max(ts) OVER earlier, ts IS NOT NULL)
)
SELECT symbol, price, volume, coalesce(h.stat_value, 0) AS high, coalesce(l.stat_value, 0) AS low,
       coalesce(c.stat_value, 0) AS previous_close, price - previous_close AS price_change,
       price_change / nullif(previous_close, 0) * 100 AS change_percentage,
       coalesce(trade_type, 'UNKNOWN') AS trade_type, ts, msg_seq, pos
FROM winners
LEFT JOIN store_values h ON h.stat_key = prefix || '-high'
LEFT JOIN store_values l ON l.stat_key = prefix || '-low'
LEFT JOIN store_values c ON c.stat_key = prefix || '-pc'
