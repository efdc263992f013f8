SELECT *, CASE WHEN count(*) OVER recent = 20 THEN avg(close_price) OVER recent END AS average_price,
       average_price + 2 * stddev_pop(close_price) OVER recent AS upper_band,
       average_price - 2 * stddev_pop(close_price) OVER recent AS lower_band
FROM minute_closes
WINDOW recent AS (PARTITION BY symbol ORDER BY minute_start ROWS 19 PRECEDING)
