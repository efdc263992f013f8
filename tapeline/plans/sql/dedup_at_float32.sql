WITH narrow AS (
    SELECT msg_seq, pos, symbol, t.price::FLOAT AS price, t.volume::FLOAT AS volume, t.ts::FLOAT AS ts,
           (t.ts::FLOAT::DOUBLE::HUGEINT - t.ts)::BIGINT AS ts_error_ms
    FROM complete_ticks t
)
SELECT *
FROM narrow
QUALIFY row_number() OVER (PARTITION BY symbol, price, volume ORDER BY ts DESC NULLS LAST, msg_seq, pos) = 1
