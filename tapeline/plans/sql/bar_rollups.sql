SELECT width_seconds, symbol, time_bucket(to_seconds(width_seconds), event_time) AS bar_start,
       arg_min(price, tick_order) AS open_price, max(price) AS high, min(price) AS low,
       arg_max(price, tick_order) AS close_price, sum(volume) AS volume, count(*) AS tick_count
FROM (SELECT *, unnest([60, 300, 3600]) AS width_seconds FROM real_trades)
GROUP BY 1, 2, 3
