-- The store's values under well-formed keys, with the parts of each key.
SELECT try_strptime(k.day, '%Y%m%d')::DATE AS trade_date, k.symbol, k.field, stat_key, stat_value
FROM (
    SELECT *, regexp_extract(stat_key, '(?s)^([0-9]{8})-(.*)-(high|low|pc)$', ['day', 'symbol', 'field']) AS k
    FROM store_values
)
WHERE trade_date >= DATE '0001-01-01'
