WITH moves AS (SELECT *, (price - previous_close) / previous_close * 100 AS change_percentage FROM trades_with_close)
SELECT trade_date, symbol, if(change_percentage > 0, 'up', 'down') AS direction, msg_seq, pos, ts, price,
       previous_close, change_percentage
FROM moves
WHERE abs(change_percentage) >= 3
QUALIFY row_number() OVER (PARTITION BY trade_date, symbol, direction ORDER BY msg_seq, pos) = 1
