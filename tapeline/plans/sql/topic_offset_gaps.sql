WITH offsets AS (
    SELECT partition_no, record_offset, make_timestamp(min(epoch_us(appended_at))) AS first_at,
           make_timestamp(max(epoch_us(appended_at))) AS last_at
    FROM raw_records
    GROUP BY ALL
)
SELECT partition_no, record_offset + 1 AS first_missing, lead(record_offset) OVER topic - 1 AS last_missing,
       last_missing - first_missing + 1 AS missing_count, last_at AS before_at, lead(first_at) OVER topic AS after_at
FROM offsets
WINDOW topic AS (PARTITION BY partition_no ORDER BY record_offset)
QUALIFY missing_count > 0
