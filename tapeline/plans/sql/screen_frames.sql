SELECT msg_seq, verdict,
       CASE WHEN verdict = 'accepted' THEN len(trades)::INTEGER END AS tick_count,
       CASE WHEN verdict = 'accepted' THEN lead_symbol END AS lead_symbol,
       CASE WHEN verdict = 'accepted' THEN peak END AS peak
FROM decoded_messages
WHERE origin = 'feed'
