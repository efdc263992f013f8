WITH days AS (
    SELECT trade_date, symbol, sum(price * volume) AS turnover,
           (arg_max(price, tick_order) - arg_min(price, tick_order)) / arg_min(price, tick_order) * 100 AS day_return
    FROM real_trades
    GROUP BY ALL
),
members AS (SELECT *, count(*) OVER (PARTITION BY list_id) AS member_count FROM (SELECT DISTINCT * FROM watchlists))
SELECT list_id, trade_date, member_count, count(*) AS traded_count, avg(day_return) AS mean_return,
       sum(turnover) AS turnover, first(symbol ORDER BY day_return DESC, symbol) AS best_symbol,
       first(symbol ORDER BY day_return, symbol) AS worst_symbol
FROM members JOIN days USING (symbol)
GROUP BY 1, 2, 3
