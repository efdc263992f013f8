SELECT msg_seq, pos, symbol, price, coalesce(stat_value, 0) AS previous_close, price - previous_close AS price_change,
       price_change / nullif(previous_close, 0) * 100 AS change_percentage
FROM message_ticks
ASOF LEFT JOIN value_history
    ON stat_key = strftime(arrival_date, '%Y%m%d') || '-' || symbol || '-pc' AND received_at >= written_at
WHERE symbol IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL
