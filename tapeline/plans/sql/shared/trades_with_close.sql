-- The real trades, with their day's stored previous close if it is positive.
SELECT t.*, stat_value AS previous_close
FROM real_trades t
LEFT JOIN store_values ON stat_key = strftime(trade_date, '%Y%m%d') || '-' || symbol || '-pc' AND stat_value > 0
