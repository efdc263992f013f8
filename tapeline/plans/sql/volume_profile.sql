SELECT *, volume / sum(volume) OVER day_levels AS volume_share,
       sum(volume) OVER (day_levels ORDER BY price) / sum(volume) OVER day_levels AS cumulative_share
FROM (SELECT trade_date, symbol, price, count(*) AS tick_count, sum(volume) AS volume FROM real_trades GROUP BY 1, 2, 3)
WINDOW day_levels AS (PARTITION BY trade_date, symbol)
