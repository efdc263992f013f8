-- Quote responses, with the previous close if the response is valid.
WITH bodies AS (SELECT *, CASE WHEN json_valid(response_body) THEN response_body END AS body FROM quote_responses)
SELECT request_seq, run_id, trade_date, symbol, http_status,
       CASE WHEN json_type(body, '$.pc') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (body ->> '$.pc')::DOUBLE END AS pc,
       CASE WHEN http_status = 200 THEN nullif(pc, 0) END AS previous_close
FROM bodies
