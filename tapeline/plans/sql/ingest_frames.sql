SELECT arrival_date, verdict, count(*) AS frame_count
FROM decoded_messages
WHERE origin = 'feed' AND verdict <> 'ping'
GROUP BY ALL
