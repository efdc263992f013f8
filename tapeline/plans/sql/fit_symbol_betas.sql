SELECT symbol, count(*) AS return_count,
       CASE WHEN min(market) < max(market) THEN regr_intercept(log_return, market) END AS alpha,
       CASE WHEN min(market) < max(market) THEN regr_slope(log_return, market) END AS beta
FROM (SELECT *, median(log_return) OVER (PARTITION BY hour_start) AS market FROM hourly_returns)
GROUP BY ALL
HAVING count(*) >= 8
