SELECT * EXCLUDE (pc)
FROM checked_quotes
QUALIFY bool_and(previous_close IS NOT NULL) OVER (PARTITION BY run_id ORDER BY request_seq)
