-- The correlation of hourly returns for symbols that share a list and at least eight hours.
WITH pairs AS (
    SELECT DISTINCT a.symbol AS symbol_a, b.symbol AS symbol_b
    FROM watchlists a JOIN watchlists b ON a.list_id = b.list_id AND a.symbol < b.symbol
)
SELECT symbol_a, symbol_b, count(*) AS shared_hours,
       CASE WHEN min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
            THEN corr(a.log_return, b.log_return) END AS correlation
FROM pairs
JOIN hourly_returns a ON a.symbol = symbol_a
JOIN hourly_returns b ON b.symbol = symbol_b AND b.hour_start = a.hour_start
GROUP BY ALL
HAVING count(*) >= 8
