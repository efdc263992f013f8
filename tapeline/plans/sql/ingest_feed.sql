WITH ranges AS (
    SELECT strftime(arrival_date, '%Y%m%d') || '-' || lead_symbol AS prefix, max(peak) AS high, min(peak) AS low
    FROM decoded_messages
    WHERE origin = 'feed' AND verdict = 'accepted' AND lead_symbol IS NOT NULL AND peak IS NOT NULL
    GROUP BY ALL
)
SELECT prefix || '-high' AS stat_key, high AS stat_value FROM ranges
UNION ALL
SELECT prefix || '-low', low FROM ranges
