SELECT msg_seq, pos, symbol, price, volume, trade_type, ts FROM decoded_ticks WHERE origin = 'raw'
