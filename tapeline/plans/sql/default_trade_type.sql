SELECT * EXCLUDE (received_at) REPLACE (coalesce(trade_type, 'UNKNOWN') AS trade_type) FROM ticks
