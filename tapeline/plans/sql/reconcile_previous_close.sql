WITH closes AS (
    SELECT symbol, trade_date AS feed_date, arg_max(price, tick_order) AS feed_close FROM real_trades GROUP BY ALL
)
SELECT trade_date, q.symbol, previous_close AS quoted_close, feed_close, feed_date,
       (quoted_close - feed_close) / feed_close * 100 AS gap_percentage,
       CASE WHEN feed_close IS NULL THEN 'no_ticks' WHEN abs(gap_percentage) <= 0.5 THEN 'match'
            ELSE 'mismatch' END AS verdict
FROM quoted_closes q ASOF LEFT JOIN closes c ON c.symbol = q.symbol AND trade_date > feed_date
