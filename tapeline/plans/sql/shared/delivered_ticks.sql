-- One row per element of every row of trade_messages, redelivered rows included.
SELECT t.* FROM message_ticks t JOIN trade_messages USING (msg_seq)
