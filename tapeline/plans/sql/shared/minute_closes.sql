-- Each symbol's last price in every minute in which it traded.
SELECT symbol, date_trunc('minute', event_time) AS minute_start, arg_max(price, tick_order) AS close_price
FROM real_trades
GROUP BY ALL
