WITH traded AS (SELECT symbol, count(*) AS row_count FROM ticks WHERE symbol IS NOT NULL GROUP BY ALL)
SELECT w.symbol, count(DISTINCT list_id) AS list_count,
       first(t.symbol ORDER BY row_count DESC, t.symbol) AS likely_symbol
FROM watchlists w LEFT JOIN traded t ON upper(trim(t.symbol, ' ')) = upper(trim(w.symbol, ' '))
WHERE w.symbol NOT IN (SELECT symbol FROM traded)
GROUP BY w.symbol
