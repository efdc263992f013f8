WITH published AS (
    SELECT *
    FROM decoded_ticks
    WHERE origin = 'feed' AND verdict = 'accepted' AND symbol IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL
    WINDOW earlier AS (PARTITION BY symbol, price, volume ORDER BY msg_seq, pos
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY coalesce(ts > max(ts) OVER earlier, true) AND ts BETWEEN -62135596800000 AND 253402300799999
),
ranges AS (
    SELECT arrival_date, lead_symbol, msg_seq, max(peak) OVER so_far AS high, min(peak) OVER so_far AS low
    FROM decoded_messages
    WHERE origin = 'feed' AND verdict = 'accepted'
    WINDOW so_far AS (PARTITION BY arrival_date, lead_symbol ORDER BY msg_seq)
)
SELECT p.msg_seq, pos, p.symbol, price, volume, coalesce(high, 0) AS high, coalesce(low, 0) AS low,
       coalesce(previous_close, 0) AS previous_close, epoch_ms(ts) AS event_time
FROM published p
ASOF LEFT JOIN ranges r ON r.arrival_date = p.arrival_date AND r.lead_symbol = p.symbol AND p.msg_seq >= r.msg_seq
LEFT JOIN quoted_closes q ON q.trade_date = p.arrival_date AND q.symbol = p.symbol
