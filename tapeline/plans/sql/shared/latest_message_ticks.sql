-- The latest tick of each symbol, price and volume in trade_messages.
SELECT msg_seq, pos, symbol, price, volume, trade_type, ts
FROM message_ticks
QUALIFY row_number() OVER (PARTITION BY symbol, price, volume ORDER BY ts DESC NULLS LAST, msg_seq, pos) = 1
