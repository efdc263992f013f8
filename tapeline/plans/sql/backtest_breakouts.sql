WITH bars AS (
    SELECT symbol, date_trunc('minute', epoch_ms(ts)) AS minute,
           arg_min(price, tick_order) AS open, arg_max(price, tick_order) AS close
    FROM real_trades
    GROUP BY ALL
),
signals AS (
    SELECT *, CASE WHEN count(*) OVER recent < lookback THEN NULL
                   WHEN close > max(close) OVER recent THEN true
                   WHEN close < min(close) OVER recent THEN false END AS wants
    FROM bars, (VALUES (10), (30), (90)) settings (lookback)
    WINDOW recent AS (PARTITION BY symbol, lookback ORDER BY minute ROWS BETWEEN lookback PRECEDING AND 1 PRECEDING)
),
positions AS (
    SELECT *, coalesce(last_value(wants IGNORE NULLS) OVER earlier, false) AS holds
    FROM signals
    WINDOW earlier AS (PARTITION BY symbol, lookback ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
fills AS (
    SELECT * FROM positions QUALIFY holds <> lag(holds) OVER (PARTITION BY symbol, lookback ORDER BY minute)
)
SELECT symbol, lookback, minute AS entry_time, open AS entry_price, lead(minute) OVER in_time AS exit_time,
       lead(open) OVER in_time AS exit_price, (exit_price - open) / open * 100 AS return_percentage
FROM fills
WINDOW in_time AS (PARTITION BY symbol, lookback ORDER BY minute)
QUALIFY holds
