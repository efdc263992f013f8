SELECT trade_date, symbol, max(price) AS high, min(price) AS low
FROM dated_ticks
WHERE trade_date IS NOT NULL AND symbol IS NOT NULL AND price IS NOT NULL
GROUP BY ALL
