SELECT 'symbol_price' AS metric, symbol, arg_max(price, (msg_seq, pos)) AS gauge_value
FROM ticks
WHERE symbol IS NOT NULL AND price IS NOT NULL
GROUP BY symbol
