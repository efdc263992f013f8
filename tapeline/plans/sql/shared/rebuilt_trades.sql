-- The latest tick of each trade, with its true running range and its quoted close.
WITH ranged AS (
    SELECT *, max(price) OVER so_far AS day_high, min(price) OVER so_far AS day_low
    FROM dated_ticks
    WINDOW so_far AS (PARTITION BY symbol, trade_date ORDER BY msg_seq)
)
SELECT symbol, price, volume, if(trade_date IS NULL, 0, day_high) AS high, if(trade_date IS NULL, 0, day_low) AS low,
       coalesce(q.previous_close, 0) AS previous_close, price - coalesce(q.previous_close, 0) AS price_change,
       price_change / q.previous_close * 100 AS change_percentage, coalesce(trade_type, 'UNKNOWN') AS trade_type, ts
FROM ranged LEFT JOIN quoted_closes q USING (trade_date, symbol)
WHERE symbol IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, price, volume ORDER BY ts DESC NULLS LAST, msg_seq, pos) = 1
