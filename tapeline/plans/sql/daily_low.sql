SELECT trade_date, symbol, low FROM peak_ranges
