-- The processed records that have a symbol and a time.
SELECT record_seq, symbol, price, volume, high, low, previous_close, price_change, change_percentage,
       trade_type, ts, epoch_ms(ts) AS event_time, epoch_ms(ts)::DATE AS trade_date
FROM processed_trades
WHERE symbol IS NOT NULL AND ts BETWEEN -62135596800000 AND 253402300799999
