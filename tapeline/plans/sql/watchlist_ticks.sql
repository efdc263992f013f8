SELECT msg_seq, pos, symbol, price, volume, trade_type, ts FROM ticks WHERE symbol IN (SELECT symbol FROM watchlists)
