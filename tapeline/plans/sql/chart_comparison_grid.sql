WITH slots AS (
    SELECT symbol, trade_date, time_bucket(INTERVAL 5 MINUTE, event_time) AS slot_start,
           arg_min(t.price, tick_order) AS open_price, arg_max(t.price, tick_order) AS price
    FROM real_trades t
    WHERE symbol IN (SELECT symbol FROM watchlists)
    GROUP BY 1, 2, 3
),
grid AS (
    SELECT symbol, arg_min(open_price, s.slot_start) AS day_open,
           unnest(generate_series(min(s.slot_start), max(s.slot_start), INTERVAL 5 MINUTE)) AS slot_start
    FROM slots s
    GROUP BY symbol, trade_date
)
SELECT g.symbol, g.slot_start, price, g.slot_start <> s.slot_start AS is_filled, price / day_open * 100 AS rebased
FROM grid g ASOF JOIN slots s ON s.symbol = g.symbol AND g.slot_start >= s.slot_start
