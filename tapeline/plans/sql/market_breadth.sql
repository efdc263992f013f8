WITH closes AS (
    SELECT trade_date, symbol, previous_close, date_trunc('hour', event_time) AS hour_start,
           arg_max(price, tick_order) AS close_price
    FROM trades_with_close
    GROUP BY ALL
),
standings AS (
    SELECT h.hour_start, symbol, arg_max(close_price, c.hour_start) - previous_close AS change
    FROM (SELECT DISTINCT trade_date, hour_start FROM closes) h
    JOIN closes c ON c.trade_date = h.trade_date AND c.hour_start <= h.hour_start
    GROUP BY h.hour_start, symbol, previous_close
)
SELECT hour_start, count(*) FILTER (change > 0) AS advancing, count(*) FILTER (change < 0) AS declining,
       count(*) FILTER (change = 0) AS unchanged, count(*) FILTER (change IS NULL) AS no_close
FROM standings
GROUP BY ALL
