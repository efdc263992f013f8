SELECT 'symbol_volume' AS metric, symbol, arg_max(volume, (msg_seq, pos)) AS gauge_value
FROM ticks
WHERE symbol IS NOT NULL AND volume IS NOT NULL
GROUP BY symbol
