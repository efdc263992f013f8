WITH restated AS (
    SELECT t.*, coalesce(h.stat_value, 0) AS new_high, coalesce(l.stat_value, 0) AS new_low,
           coalesce(c.stat_value, 0) AS new_close
    FROM (SELECT *, strftime(arrival_date, '%Y%m%d') || '-' || symbol AS prefix FROM processed_trades) t
    LEFT JOIN store_values h ON h.stat_key = prefix || '-high'
    LEFT JOIN store_values l ON l.stat_key = prefix || '-low'
    LEFT JOIN store_values c ON c.stat_key = prefix || '-pc'
    WHERE symbol IS NOT NULL AND price IS NOT NULL
)
SELECT record_seq, symbol, price, new_high AS high, new_low AS low, new_close AS previous_close,
       price - new_close AS price_change, (price - new_close) / nullif(new_close, 0) * 100 AS change_percentage,
       (new_high IS DISTINCT FROM r.high)::INTEGER + (new_low IS DISTINCT FROM r.low)::INTEGER
           + (new_close IS DISTINCT FROM r.previous_close)::INTEGER AS changed_stats
FROM restated r
