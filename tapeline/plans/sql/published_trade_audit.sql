SELECT arrival_date, count(*) AS trade_count,
       count(*) FILTER (coalesce(high, 0) = 0 OR coalesce(low, 0) = 0) AS no_range,
       count(*) FILTER (coalesce(previous_close, 0) = 0) AS no_close,
       count(*) FILTER (high <> 0 AND low <> 0 AND (price < low OR price > high)) AS outside_range,
       count(*) FILTER (abs(price_change - (price - previous_close)) > 1e-4 * abs(price)) AS wrong_change
FROM processed_trades
WHERE price IS NOT NULL
GROUP BY arrival_date
