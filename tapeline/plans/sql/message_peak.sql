SELECT msg_seq, list_max(list_transform(trades, lambda e: e.p)) AS peak FROM trade_messages
