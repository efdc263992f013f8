SELECT trade_date, symbol, price, volume, ts, msg_seq, pos
FROM complete_ticks
WHERE abs(ts::HUGEINT * 1000 - epoch_us(received_at)) <= 86400000000
QUALIFY row_number() OVER (PARTITION BY trade_date, symbol, price, volume ORDER BY ts DESC, msg_seq, pos) = 1
