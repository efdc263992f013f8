SELECT arrival_date AS trade_date, lead_symbol AS symbol, max(peak) AS high, min(peak) AS low
FROM decoded_messages
WHERE origin = 'feed' AND verdict = 'accepted' AND lead_symbol IS NOT NULL AND peak IS NOT NULL
GROUP BY ALL
