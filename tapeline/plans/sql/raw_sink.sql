SELECT msg_seq, payload FROM decoded_messages WHERE origin = 'feed' AND verdict = 'accepted'
