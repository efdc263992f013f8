SELECT trade_date, symbol, high FROM peak_ranges
