SELECT msg_seq, pos, strftime(trade_date, '%Y%m%d') || '-' || symbol || '-pc' AS stat_key, price_change,
       change_percentage
FROM tick_changes
