WITH seen AS (
    SELECT strftime(trade_date, '%Y%m%d') || '-' || symbol AS prefix, msg_seq, pos, price,
           max(price) OVER earlier AS high, min(price) OVER earlier AS low
    FROM (SELECT DISTINCT * FROM dated_ticks WHERE symbol IS NOT NULL AND price IS NOT NULL AND trade_date IS NOT NULL)
    WINDOW earlier AS (PARTITION BY symbol, trade_date ORDER BY msg_seq, pos
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT prefix || '-high' AS stat_key, msg_seq, pos, price AS stat_value, high AS replaced_value
FROM seen
WHERE high IS NULL OR price > high
UNION ALL
SELECT prefix || '-low', msg_seq, pos, price, low FROM seen WHERE low IS NULL OR price < low
