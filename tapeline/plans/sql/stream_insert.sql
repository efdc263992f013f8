SELECT * EXCLUDE (msg_seq, pos), count(*) OVER (PARTITION BY symbol) AS key_count, msg_seq, pos
FROM raw_winners
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY msg_seq DESC, pos DESC) = 1
