SELECT symbol, price, volume, coalesce(s.high, 0) AS high, coalesce(s.low, 0) AS low,
       coalesce(s.previous_close, 0) AS previous_close, price - coalesce(s.previous_close, 0) AS price_change,
       price_change / nullif(s.previous_close, 0) * 100 AS change_percentage,
       coalesce(trade_type, 'UNKNOWN') AS trade_type, ts
FROM dated_ticks LEFT JOIN stored_statistics s USING (symbol, trade_date)
WHERE symbol IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL
