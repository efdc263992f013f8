WITH records AS (
    SELECT DISTINCT r.msg_seq, partition_no, record_offset, appended_at, coalesce(len(trades), 0) AS tick_count
    FROM raw_records r JOIN decoded_messages m ON m.origin = 'raw' AND m.msg_seq = r.msg_seq
),
starts AS (
    SELECT partition_no,
           coalesce(max(record_offset) FILTER (appended_at < TIMESTAMPTZ '2026-03-09 00:00:00+00') + 1,
                    min(record_offset)) AS start_offset
    FROM records
    GROUP BY ALL
)
SELECT partition_no, start_offset, max(record_offset) + 1 AS next_offset,
       count(*) FILTER (record_offset < start_offset) AS skipped_records,
       count(*) FILTER (record_offset >= start_offset) AS consumed_records,
       coalesce(sum(tick_count) FILTER (record_offset >= start_offset), 0)::BIGINT AS consumed_ticks
FROM records JOIN starts USING (partition_no)
GROUP BY ALL
