SELECT trade_date, symbol, field, stat_key FROM keyed_values
