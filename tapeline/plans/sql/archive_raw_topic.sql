SELECT DISTINCT msg_seq, arrival_date, readable, trade_type, trades FROM decoded_messages WHERE origin = 'raw'
