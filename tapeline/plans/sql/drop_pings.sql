SELECT msg_seq, trade_type, payload FROM decoded_messages WHERE origin = 'feed' AND trade_type IS DISTINCT FROM 'ping'
