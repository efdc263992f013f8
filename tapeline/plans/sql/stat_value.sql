SELECT write_seq, stat_key, coalesce(number, 0) AS stat_value FROM numeric_writes
