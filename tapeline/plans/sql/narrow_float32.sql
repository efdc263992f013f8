SELECT msg_seq, pos, symbol, t.price::FLOAT AS price, t.volume::FLOAT AS volume, trade_type, t.ts::FLOAT AS ts,
       (t.ts::FLOAT::DOUBLE::HUGEINT - t.ts)::BIGINT AS ts_error_ms
FROM ticks t
