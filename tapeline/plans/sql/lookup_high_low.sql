SELECT msg_seq, pos, symbol, trade_date, price, coalesce(high, 0) AS high, coalesce(low, 0) AS low
FROM dated_ticks LEFT JOIN stored_statistics USING (symbol, trade_date)
