WITH applied AS (
    SELECT arrival_date, key_symbol AS symbol, record_seq, price, volume, is_delete
    FROM processed_trades
    WHERE key_symbol IS NOT NULL AND (is_delete OR readable)
    QUALIFY record_seq = max(record_seq) OVER (PARTITION BY key_symbol, arrival_date)
),
grid AS (
    SELECT symbol, unnest((SELECT list(DISTINCT arrival_date) FROM applied)) AS merge_date
    FROM (SELECT DISTINCT symbol FROM applied)
)
SELECT merge_date, g.symbol,
       CASE WHEN coalesce(earlier.is_delete, true) THEN 'inserted'
            WHEN later.is_delete THEN 'deleted'
            WHEN later.arrival_date = merge_date THEN 'updated'
            ELSE 'kept' END AS outcome,
       later.record_seq, later.price, later.volume
FROM grid g
ASOF LEFT JOIN applied earlier ON earlier.symbol = g.symbol AND merge_date > earlier.arrival_date
ASOF LEFT JOIN applied later ON later.symbol = g.symbol AND merge_date >= later.arrival_date
WHERE NOT earlier.is_delete OR NOT later.is_delete
