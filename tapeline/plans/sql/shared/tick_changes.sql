-- Every row of ticks against the quoted previous close of its day.
SELECT msg_seq, pos, symbol, trade_date, price, coalesce(q.previous_close, 0) AS previous_close,
       price - coalesce(q.previous_close, 0) AS price_change, price_change / q.previous_close * 100 AS change_percentage
FROM dated_ticks LEFT JOIN quoted_closes q USING (symbol, trade_date)
