WITH commits AS (
    SELECT *, date_trunc('hour', make_timestamp(epoch_us(committed_at))) AS hour
    FROM consumer_commits
    WHERE group_name IS NOT NULL AND next_offset >= 0
),
records AS (
    SELECT partition_no, record_offset, make_timestamp(epoch_us(appended_at)) AS appended,
           date_trunc('hour', appended) AS hour
    FROM raw_records
),
hours AS (SELECT hour AS hour_start FROM commits UNION SELECT hour FROM records),
saved AS (
    SELECT group_name, partition_no, hour_start, arg_max(next_offset, commit_seq) AS saved_offset
    FROM commits JOIN hours ON hour <= hour_start
    GROUP BY ALL
)
SELECT group_name, s.partition_no, hour_start, saved_offset, max(record_offset) + 1 AS end_offset,
       greatest(end_offset - saved_offset, 0) AS offset_lag,
       min(appended) FILTER (record_offset >= saved_offset) AS oldest_unread_at
FROM saved s LEFT JOIN records r ON r.partition_no = s.partition_no AND r.hour <= hour_start
GROUP BY group_name, s.partition_no, hour_start, saved_offset
