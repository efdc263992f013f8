-- The frames of the feed and the records of the raw topic, decoded. A mistyped value is null.
WITH texts AS (
    SELECT 'feed' AS origin, msg_seq, received_at AS arrived_at, payload FROM feed_frames
    UNION ALL
    SELECT 'raw', msg_seq, appended_at, payload FROM raw_records
),
documents AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM texts)
SELECT origin, msg_seq, payload, make_timestamp(epoch_us(arrived_at))::DATE AS arrival_date,
       coalesce(json_type(doc) = 'OBJECT', false) AS readable,
       json_type(doc, '$.type') IS NOT NULL AS has_type,
       CASE WHEN json_type(doc, '$.type') = 'VARCHAR' THEN doc ->> '$.type' END AS trade_type,
       CASE WHEN json_type(doc, '$.data') = 'ARRAY' THEN list_transform(
           json_extract(doc, '$.data[*]'),
           lambda e: CASE WHEN json_type(e) = 'OBJECT' THEN {
               'c': CASE WHEN json_type(e, '$.c') = 'ARRAY' THEN list_transform(
                   json_extract(e, '$.c[*]'),
                   lambda code: CASE WHEN json_type(code) = 'VARCHAR' THEN code ->> '$' END) END,
               'p': CASE WHEN json_type(e, '$.p') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (e ->> '$.p')::DOUBLE END,
               's': CASE WHEN json_type(e, '$.s') = 'VARCHAR' THEN e ->> '$.s' END,
               't': CASE WHEN json_type(e, '$.t') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(e ->> '$.t' AS BIGINT) END,
               'v': CASE WHEN json_type(e, '$.v') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (e ->> '$.v')::DOUBLE END
           } END) END AS trades,
       CASE WHEN NOT readable THEN 'not_object'
            WHEN NOT has_type THEN 'no_type'
            WHEN trade_type = 'ping' THEN 'ping'
            WHEN coalesce(len(trades), 0) = 0 THEN 'no_data'
            ELSE 'accepted' END AS verdict,
       trades[1].s AS lead_symbol,
       list_max(list_transform(trades, lambda e: e.p)) AS peak
FROM documents
