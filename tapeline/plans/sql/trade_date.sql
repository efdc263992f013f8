SELECT * EXCLUDE (received_at, arrival_date) FROM dated_ticks
