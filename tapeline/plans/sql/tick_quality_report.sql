SELECT arrival_date, sum(copies)::BIGINT AS row_count, count(*) AS tick_count,
       count(*) FILTER (symbol IS NULL) AS null_symbol,
       count(*) FILTER (price IS NULL) AS null_price,
       count(*) FILTER (volume IS NULL) AS null_volume,
       count(*) FILTER (trade_type IS NULL) AS null_type,
       count(*) FILTER (ts IS NULL) AS null_ts,
       count(*) FILTER (symbol IS NULL OR price IS NULL OR volume IS NULL) AS incomplete,
       count(*) FILTER (price <= 0 OR volume <= 0) AS non_positive,
       count(*) FILTER (ts::HUGEINT * 1000 > epoch_us(received_at)) AS ahead_of_clock
FROM (SELECT *, count(*) AS copies FROM dated_ticks GROUP BY ALL)
GROUP BY arrival_date
