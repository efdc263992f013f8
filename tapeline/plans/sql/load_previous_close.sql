WITH unbroken AS (
    SELECT *
    FROM checked_quotes
    WHERE symbol IN (SELECT symbol FROM watchlists)
    QUALIFY bool_and(previous_close IS NOT NULL) OVER (PARTITION BY run_id ORDER BY request_seq)
),
written AS (
    SELECT strftime(trade_date, '%Y%m%d') || '-' || symbol || '-pc' AS stat_key, previous_close, request_seq
    FROM unbroken
    UNION ALL
    SELECT stat_key, stat_value, NULL FROM store_values WHERE ends_with(stat_key, '-pc')
)
SELECT * FROM written QUALIFY row_number() OVER (PARTITION BY stat_key ORDER BY request_seq DESC NULLS LAST) = 1
