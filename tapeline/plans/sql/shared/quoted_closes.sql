-- The last valid quote of each day and symbol.
SELECT trade_date, symbol, arg_max(previous_close, request_seq) AS previous_close
FROM checked_quotes
WHERE previous_close IS NOT NULL
GROUP BY ALL
