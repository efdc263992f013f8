SELECT msg_seq, pos, ts, epoch_ms(CASE WHEN trade_date IS NOT NULL THEN ts END) AS event_time FROM dated_ticks
