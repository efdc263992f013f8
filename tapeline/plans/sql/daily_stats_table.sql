SELECT trade_date, symbol, coalesce(high, 0) AS high, coalesce(low, 0) AS low,
       coalesce(previous_close, 0) AS previous_close
FROM stored_statistics
WHERE symbol <> ''
