-- The distinct records of the processed topic, decoded. A mistyped value is null.
WITH documents AS (
    SELECT DISTINCT *,
           CASE WHEN json_valid(payload) THEN payload END AS doc,
           CASE WHEN json_valid(record_key) THEN record_key END AS key_doc
    FROM processed_records
),
numbers AS (
    SELECT *, list_transform(
        ['price', 'volume', 'high', 'low', 'previous_close', 'price_change', 'change_percentage', 'ts'],
        lambda n: CASE WHEN json_type(doc, '$.' || n) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                       THEN (doc ->> ('$.' || n))::DOUBLE END) AS n
    FROM documents
)
SELECT record_seq, make_timestamp(epoch_us(appended_at))::DATE AS arrival_date,
       payload IS NULL AS is_delete, coalesce(json_type(doc) = 'OBJECT', false) AS readable,
       CASE WHEN json_type(key_doc, '$.symbol') = 'VARCHAR' THEN key_doc ->> '$.symbol' END AS key_symbol,
       CASE WHEN json_type(doc, '$.symbol') = 'VARCHAR' THEN doc ->> '$.symbol' END AS symbol,
       n[1] AS price, n[2] AS volume, n[3] AS high, n[4] AS low, n[5] AS previous_close, n[6] AS price_change,
       n[7] AS change_percentage,
       CASE WHEN json_type(doc, '$.trade_type') = 'VARCHAR' THEN doc ->> '$.trade_type' END AS trade_type,
       CASE WHEN json_type(doc, '$.ts') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(doc ->> '$.ts' AS BIGINT)
            ELSE TRY_CAST(floor(n[8]) AS BIGINT) END AS ts
FROM numbers
