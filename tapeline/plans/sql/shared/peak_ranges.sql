-- The greatest and least message peak per day of arrival and lead symbol.
SELECT arrival_date AS trade_date, symbol, max(peak) AS high, min(peak) AS low
FROM (SELECT *, max(price) OVER (PARTITION BY msg_seq) AS peak FROM message_ticks)
WHERE pos = 0 AND symbol IS NOT NULL AND peak IS NOT NULL
GROUP BY arrival_date, symbol
