SELECT symbol, price, volume, trade_type, ts FROM delivered_ticks
