SELECT record_seq, t.symbol, price, arrival_date AS trade_date, coalesce(s.high, 0) AS high, coalesce(s.low, 0) AS low,
       coalesce(s.previous_close, 0) AS previous_close
FROM processed_records
JOIN processed_trades t USING (record_seq)
LEFT JOIN stored_statistics s ON s.symbol = t.symbol AND s.trade_date = arrival_date
