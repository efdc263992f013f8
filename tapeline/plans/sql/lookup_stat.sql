SELECT msg_seq, pos, symbol, trade_date, price, coalesce(stat_value, 0) AS stat_value
FROM dated_ticks LEFT JOIN store_values ON stat_key = strftime(trade_date, '%Y%m%d') || '-' || symbol || '-high'
