WITH keyed AS (
    SELECT *, strftime(trade_date, '%Y%m%d') || '-' || symbol || '-pc' AS stat_key
    FROM complete_ticks
    WHERE trade_date IS NOT NULL
),
changes AS (
    SELECT *, coalesce(stat_value, 0) AS previous_close, price - previous_close AS change,
           change / nullif(previous_close, 0) * 100 AS percentage
    FROM keyed LEFT JOIN store_values USING (stat_key)
)
SELECT trade_date, symbol, stat_key, count(*) AS tick_count, previous_close, min(change) AS min_change,
       max(change) AS max_change, min(percentage) AS min_percentage, max(percentage) AS max_percentage
FROM changes
GROUP BY ALL
