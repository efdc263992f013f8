SELECT msg_seq, pos, symbol, price, volume, trade_type, ts
FROM delivered_ticks
WHERE symbol IN (SELECT symbol FROM watchlists)
