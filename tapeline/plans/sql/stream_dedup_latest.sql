SELECT * FROM latest_message_ticks
