SELECT metric, symbol, arg_max(reading, (msg_seq, pos)) AS gauge_value
FROM (SELECT *, unnest(['symbol_price', 'symbol_volume']) AS metric, unnest([price, volume]) AS reading FROM ticks)
WHERE symbol IS NOT NULL AND reading IS NOT NULL
GROUP BY ALL
