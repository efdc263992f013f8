SELECT msg_seq, pos, symbol, ts, price, max(price) OVER recent AS high, min(price) OVER recent AS low,
       count(*) OVER recent AS tick_count
FROM timed_trades
WINDOW recent AS (PARTITION BY symbol ORDER BY ts::HUGEINT RANGE BETWEEN 300000 PRECEDING AND CURRENT ROW)
