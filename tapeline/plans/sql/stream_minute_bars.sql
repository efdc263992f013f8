SELECT symbol, date_trunc('minute', event_time) AS minute_start, arg_min(price, tick_order) AS open_price,
       max(price) AS high, min(price) AS low, arg_max(price, tick_order) AS close_price, sum(volume) AS volume,
       count(*) AS tick_count
FROM real_trades
WHERE abs(ts::HUGEINT * 1000 - epoch_us(received_at)) <= 120000000
GROUP BY 1, 2
