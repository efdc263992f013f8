SELECT * EXCLUDE (received_at) FROM ticks WHERE symbol IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL
