WITH instants AS (
    SELECT symbol, ts::HUGEINT AS at_ts, arg_max(price, tick_order) AS standing FROM timed_trades GROUP BY ALL
)
SELECT msg_seq, pos, t.symbol, ts, price, a.standing AS price_1m, b.standing AS price_5m,
       (price_1m - price) / price * 100 AS change_1m, (price_5m - price) / price * 100 AS change_5m
FROM timed_trades t
ASOF JOIN instants a ON a.symbol = t.symbol AND ts::HUGEINT + 60000 >= a.at_ts
ASOF JOIN instants b ON b.symbol = t.symbol AND ts::HUGEINT + 300000 >= b.at_ts
