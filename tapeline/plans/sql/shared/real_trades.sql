-- The timed trades that have a date, with their time as an instant.
SELECT *, epoch_ms(CASE WHEN trade_date IS NOT NULL THEN ts END) AS event_time
FROM timed_trades
WHERE trade_date IS NOT NULL
