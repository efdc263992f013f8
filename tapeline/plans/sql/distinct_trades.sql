SELECT min(t.msg_seq) AS msg_seq, arg_min(t.pos, (t.msg_seq, t.pos)) AS pos, symbol, price, volume,
       arg_min(coalesce(t.trade_type, 'UNKNOWN'), (t.msg_seq, t.pos)) AS trade_type, ts, count(*) AS row_count,
       count(DISTINCT (t.msg_seq, t.pos)) AS tick_count, count(DISTINCT t.msg_seq) AS message_count
FROM ticks t
WHERE symbol IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL
GROUP BY symbol, price, volume, ts
