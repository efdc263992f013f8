SELECT timezone('America/New_York', timezone('UTC', event_time))::DATE AS trade_date, symbol,
       arg_min(price, tick_order) AS open_price, max(price) AS high, min(price) AS low,
       arg_max(price, tick_order) AS close_price, sum(t.volume) AS volume,
       sum(price * t.volume) / sum(t.volume) AS vwap, count(*) AS tick_count,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM real_trades t
GROUP BY 1, 2
