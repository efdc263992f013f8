WITH messages AS (SELECT msg_seq, payload::JSON AS doc FROM decoded_messages WHERE origin = 'feed' AND readable),
objects AS (
    SELECT msg_seq, 'message' AS found_in, doc FROM messages
    UNION ALL
    SELECT msg_seq, 'tick', unnest(json_extract(doc, '$.data[*]')) FROM messages
),
fields AS (
    SELECT msg_seq, found_in, unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS kind
    FROM objects
    WHERE json_type(doc) = 'OBJECT'
)
SELECT found_in, field_name,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN kind = 'VARCHAR' THEN 'string'
            ELSE lower(kind) END AS json_type,
       count(*) AS occurrences, min(msg_seq) AS first_seq, max(msg_seq) AS last_seq,
       (found_in, field_name, json_type) IN (
           ('message', 'data', 'array'), ('message', 'type', 'string'), ('tick', 'p', 'number'),
           ('tick', 's', 'string'), ('tick', 't', 'number'), ('tick', 'v', 'number')) AS declared
FROM fields
GROUP BY 1, 2, 3
