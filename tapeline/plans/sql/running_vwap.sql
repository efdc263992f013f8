SELECT msg_seq, pos, symbol, trade_date, price, sum(volume) OVER so_far AS day_volume,
       sum(price * volume) OVER so_far / day_volume AS vwap
FROM real_trades
WINDOW so_far AS (PARTITION BY symbol, trade_date ORDER BY tick_order)
