-- The store's values as one row per day and symbol.
SELECT trade_date, symbol, max(stat_value) FILTER (field = 'high') AS high,
       max(stat_value) FILTER (field = 'low') AS low, max(stat_value) FILTER (field = 'pc') AS previous_close
FROM keyed_values
GROUP BY ALL
