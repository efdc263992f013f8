SELECT * EXCLUDE (pc) REPLACE (coalesce(previous_close, 0) AS previous_close) FROM checked_quotes
