SELECT trade_date, count(DISTINCT (msg_seq, pos)) AS tick_count, count(DISTINCT symbol) AS symbol_count
FROM dated_ticks
GROUP BY trade_date
