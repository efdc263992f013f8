SELECT msg_seq, pos, symbol, price, volume, coalesce(trade_type, 'UNKNOWN') AS trade_type, ts
FROM complete_ticks
QUALIFY row_number() OVER (PARTITION BY symbol, price, volume ORDER BY ts DESC NULLS LAST, msg_seq, pos) = 1
