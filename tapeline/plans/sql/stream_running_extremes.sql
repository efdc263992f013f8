SELECT msg_seq, pos, symbol, price, ts, if(trade_date IS NULL, 0, max(price) OVER so_far) AS high,
       if(trade_date IS NULL, 0, min(price) OVER so_far) AS low
FROM message_ticks
WHERE symbol IS NOT NULL AND price IS NOT NULL
WINDOW so_far AS (PARTITION BY symbol, trade_date ORDER BY msg_seq)
