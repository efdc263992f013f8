SELECT msg_seq, trade_type, len(trades)::INTEGER AS tick_count FROM trade_messages WHERE len(trades) > 0
