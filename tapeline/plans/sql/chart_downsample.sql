SELECT msg_seq, pos, symbol, event_time, price,
       row_number() OVER (bucket ORDER BY tick_order) = 1 AS is_first,
       row_number() OVER (bucket ORDER BY tick_order DESC) = 1 AS is_last,
       row_number() OVER (bucket ORDER BY price DESC, tick_order) = 1 AS is_high,
       row_number() OVER (bucket ORDER BY price, tick_order) = 1 AS is_low
FROM real_trades
WINDOW bucket AS (PARTITION BY symbol, time_bucket(INTERVAL 20 MINUTE, event_time))
QUALIFY is_first OR is_last OR is_high OR is_low
