-- Every tick of trade_messages that was the latest of its trade on arrival.
SELECT msg_seq, pos, symbol, price, volume, trade_type, ts
FROM message_ticks
WINDOW earlier AS (PARTITION BY symbol, price, volume ORDER BY msg_seq, pos
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 0 OR coalesce(ts > max(ts) OVER earlier, ts IS NOT NULL)
