SELECT key_symbol AS symbol, price, volume, high, low, previous_close, price_change, change_percentage,
       trade_type, ts, record_seq
FROM processed_trades
WHERE key_symbol IS NOT NULL AND (is_delete OR readable)
QUALIFY record_seq = max(record_seq) OVER (PARTITION BY key_symbol) AND NOT is_delete
