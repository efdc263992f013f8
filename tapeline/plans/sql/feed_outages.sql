WITH neighbours AS (
    SELECT msg_seq AS last_seq, lead(msg_seq) OVER feed AS next_seq, epoch_us(received_at) AS from_us,
           lead(epoch_us(received_at)) OVER feed AS until_us
    FROM feed_frames
    WINDOW feed AS (ORDER BY received_at, msg_seq)
)
SELECT last_seq, next_seq, make_timestamp(from_us) AS silent_from, make_timestamp(until_us) AS silent_until,
       (until_us - from_us) // 1000 AS silence_ms
FROM neighbours
WHERE until_us - from_us > 600000000
