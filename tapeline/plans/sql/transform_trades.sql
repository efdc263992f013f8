SELECT * EXCLUDE (msg_seq, pos) FROM raw_winners
