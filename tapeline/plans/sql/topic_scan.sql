WITH consumed AS (
    SELECT msg_seq
    FROM raw_records
    QUALIFY coalesce(record_offset > max(record_offset) FILTER (appended_at < TIMESTAMPTZ '2026-03-09 00:00:00+00')
                                     OVER (PARTITION BY partition_no), true)
)
SELECT symbol, price, volume, trade_type, ts
FROM decoded_ticks
WHERE origin = 'raw' AND msg_seq IN (SELECT msg_seq FROM consumed)
