WITH grid AS (
    SELECT symbol, unnest((SELECT list(DISTINCT trade_date) FROM quote_responses)) AS trade_date
    FROM (SELECT DISTINCT symbol FROM watchlists)
)
SELECT g.trade_date, g.symbol, previous_close, q.trade_date AS quoted_on,
       (g.trade_date - q.trade_date)::INTEGER AS age_days
FROM grid g ASOF LEFT JOIN quoted_closes q ON q.symbol = g.symbol AND g.trade_date >= q.trade_date
