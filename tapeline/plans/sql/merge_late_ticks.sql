SELECT trade_date, symbol, max(price) AS high, min(price) AS low, arg_max(price, tick_order) AS close_price,
       sum(volume) AS volume, count(*) AS tick_count, count(*) FILTER (arrival_date > trade_date) AS late_ticks,
       CASE late_ticks WHEN 0 THEN 'kept' WHEN tick_count THEN 'inserted' ELSE 'updated' END AS outcome
FROM real_trades
GROUP BY trade_date, symbol
