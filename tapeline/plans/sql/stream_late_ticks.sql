SELECT msg_seq, pos, symbol, ts, max(ts) OVER (PARTITION BY symbol ORDER BY msg_seq, pos) - ts AS lateness_ms
FROM message_changelog
WHERE symbol IS NOT NULL AND ts >= 0
QUALIFY lateness_ms > 0
