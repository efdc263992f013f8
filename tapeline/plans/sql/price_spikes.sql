WITH around AS (
    SELECT *, list_sort(list(price) OVER nearby) AS prices, len(prices)::INTEGER AS neighbour_count
    FROM real_trades
    WINDOW nearby AS (PARTITION BY trade_date, symbol ORDER BY tick_order
                      ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT msg_seq, pos, symbol, ts, price,
       (prices[(neighbour_count + 1) // 2] + prices[neighbour_count // 2 + 1]) / 2 AS median_price, neighbour_count
FROM around
WHERE neighbour_count >= 4 AND abs(price - median_price) > 0.05 * median_price
