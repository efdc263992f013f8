WITH kept AS (
    SELECT *
    FROM complete_ticks
    WHERE ts >= 0
    QUALIFY row_number() OVER (PARTITION BY symbol, price, volume ORDER BY ts DESC, msg_seq, pos) = 1
)
SELECT symbol, arg_max(k.price, (k.ts, msg_seq, pos)) AS price, arg_max(k.volume, (k.ts, msg_seq, pos)) AS volume,
       max(k.ts) AS ts, arg_max(k.price, (msg_seq, pos)) AS written_price, arg_max(k.ts, (msg_seq, pos)) AS written_ts,
       max(k.ts) - written_ts AS stale_ms
FROM kept k
GROUP BY symbol
