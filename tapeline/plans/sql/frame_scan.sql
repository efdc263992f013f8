SELECT msg_seq, make_timestamp(epoch_us(received_at)) AS received_at, payload FROM feed_frames
