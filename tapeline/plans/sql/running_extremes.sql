SELECT DISTINCT msg_seq, pos, symbol, trade_date, price,
       CASE WHEN trade_date IS NOT NULL THEN max(price) OVER so_far END AS high,
       CASE WHEN trade_date IS NOT NULL THEN min(price) OVER so_far END AS low
FROM dated_ticks
WHERE symbol IS NOT NULL AND price IS NOT NULL
WINDOW so_far AS (PARTITION BY symbol, trade_date ORDER BY msg_seq)
