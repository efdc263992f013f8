SELECT msg_seq, trades[1].s AS lead_symbol FROM trade_messages
