-- One row per element of each distinct row of trade_messages.
SELECT msg_seq, pos::INTEGER AS pos, e.s AS symbol, e.p AS price, e.v AS volume, trade_type, e.t AS ts,
       e.c AS conditions, received_at, make_timestamp(epoch_us(received_at))::DATE AS arrival_date,
       CASE WHEN e.t BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(e.t)::DATE END AS trade_date
FROM (
    SELECT msg_seq, trade_type, received_at, unnest(trades) AS e, unnest(range(len(trades))) AS pos
    FROM (SELECT DISTINCT * FROM trade_messages)
)
