WITH lives AS (
    SELECT group_name, partition_no, arg_min(next_offset, commit_seq) AS began, max(next_offset) AS ended
    FROM consumer_commits
    WHERE group_name IS NOT NULL AND next_offset >= 0
    GROUP BY group_name, partition_no, run_id
),
readers AS (SELECT group_name, partition_no, min(began) AS lowest, max(began) AS highest FROM lives GROUP BY ALL)
SELECT group_name, msg_seq, partition_no, record_offset,
       row_number() OVER (PARTITION BY group_name ORDER BY msg_seq) - 1 AS replay_offset, payload
FROM readers g JOIN (SELECT DISTINCT * FROM raw_records) r USING (partition_no)
WHERE record_offset >= lowest AND record_offset < highest AND NOT EXISTS (
    SELECT 1 FROM lives l
    WHERE l.group_name = g.group_name AND l.partition_no = g.partition_no
      AND r.record_offset >= l.began AND r.record_offset < l.ended
)
