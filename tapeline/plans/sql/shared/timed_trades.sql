-- The distinct ticks with a symbol, a time, and a finite positive price and volume.
SELECT *, (ts, msg_seq, pos) AS tick_order
FROM complete_ticks
WHERE ts IS NOT NULL AND price > 0 AND volume > 0 AND isfinite(price) AND isfinite(volume)
