SELECT msg_seq, readable, trade_type,
       list_transform(trades, lambda e: CASE WHEN e IS NOT NULL THEN {'p': e.p, 's': e.s, 't': e.t, 'v': e.v} END)
           AS trades
FROM decoded_messages
WHERE origin = 'raw'
