WITH winners AS (
    SELECT *
    FROM complete_ticks
    QUALIFY row_number() OVER (PARTITION BY symbol, price, volume ORDER BY ts DESC NULLS LAST, msg_seq, pos) = 1
),
ranges AS (
    SELECT DISTINCT trade_date, symbol, msg_seq, max(peak) OVER so_far AS high, min(peak) OVER so_far AS low
    FROM (SELECT *, max(price) OVER (PARTITION BY msg_seq) AS peak FROM dated_ticks)
    WHERE pos = 0
    WINDOW so_far AS (PARTITION BY trade_date, symbol ORDER BY msg_seq)
)
SELECT w.symbol, price, volume, coalesce(high, 0) AS high, coalesce(low, 0) AS low,
       coalesce(q.previous_close, 0) AS previous_close, price - coalesce(q.previous_close, 0) AS price_change,
       price_change / q.previous_close * 100 AS change_percentage, coalesce(trade_type, 'UNKNOWN') AS trade_type, ts
FROM winners w
ASOF LEFT JOIN ranges r ON r.trade_date = w.trade_date AND r.symbol = w.symbol AND w.msg_seq >= r.msg_seq
LEFT JOIN quoted_closes q ON q.trade_date = w.trade_date AND q.symbol = w.symbol
