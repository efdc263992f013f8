-- The distinct ticks that have a symbol, a price and a volume.
SELECT DISTINCT * FROM dated_ticks WHERE symbol IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL
