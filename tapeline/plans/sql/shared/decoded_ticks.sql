-- One row per element of each decoded message.
SELECT origin, verdict, msg_seq, pos::INTEGER AS pos, e.s AS symbol, e.p AS price, e.v AS volume, trade_type,
       e.t AS ts, arrival_date
FROM (SELECT * EXCLUDE (trades, payload), unnest(trades) AS e, unnest(range(len(trades))) AS pos FROM decoded_messages)
