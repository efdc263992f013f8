WITH peaks AS (
    SELECT *, max(price) OVER (PARTITION BY trade_date, symbol ORDER BY tick_order) AS peak_price FROM real_trades
)
SELECT trade_date, symbol, (peak_price - price) / peak_price AS drawdown, peak_price,
       min(ts) OVER (PARTITION BY trade_date, symbol, peak_price) AS peak_ts, price AS trough_price, ts AS trough_ts
FROM peaks
QUALIFY row_number() OVER (PARTITION BY trade_date, symbol ORDER BY drawdown DESC, tick_order) = 1
