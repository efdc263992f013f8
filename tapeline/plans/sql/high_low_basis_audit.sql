WITH by_tick AS (
    SELECT arrival_date, symbol, max(price) AS tick_high, min(price) AS tick_low
    FROM message_ticks
    WHERE symbol IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
),
by_message AS (
    SELECT arrival_date, symbol, max(peak) AS message_high, min(peak) AS message_low
    FROM (SELECT *, max(price) OVER (PARTITION BY msg_seq) AS peak FROM message_ticks)
    WHERE pos = 0 AND symbol IS NOT NULL AND peak IS NOT NULL
    GROUP BY ALL
)
SELECT *, coalesce(tick_high = message_high AND tick_low = message_low, false) AS agrees
FROM by_tick FULL JOIN by_message USING (arrival_date, symbol)
