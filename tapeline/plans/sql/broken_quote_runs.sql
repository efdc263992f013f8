WITH stops AS (
    SELECT run_id, request_seq, symbol, http_status
    FROM checked_quotes
    WHERE previous_close IS NULL
    QUALIFY request_seq = min(request_seq) OVER (PARTITION BY run_id)
)
SELECT s.*, count(*) FILTER (q.request_seq < s.request_seq) AS stored_quotes,
       count(previous_close) FILTER (q.request_seq > s.request_seq) AS lost_quotes
FROM stops s JOIN checked_quotes q ON q.run_id = s.run_id
GROUP BY ALL
