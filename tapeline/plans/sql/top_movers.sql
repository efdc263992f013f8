WITH moves AS (
    SELECT trade_date, symbol, arg_max(price, tick_order) AS last_price, previous_close,
           (last_price - previous_close) / previous_close * 100 AS change_percentage
    FROM trades_with_close
    GROUP BY trade_date, symbol, previous_close
)
SELECT trade_date, if(change_percentage > 0, 'up', 'down') AS direction,
       row_number() OVER (PARTITION BY trade_date, direction ORDER BY abs(change_percentage) DESC, symbol)::INTEGER
           AS place,
       symbol, last_price, previous_close, change_percentage
FROM moves
WHERE change_percentage <> 0
QUALIFY place <= 10
