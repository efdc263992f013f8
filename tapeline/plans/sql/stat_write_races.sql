WITH history AS (
    SELECT write_seq, stat_key, number AS written_value, ends_with(stat_key, '-high') AS is_high,
           if(is_high, max(number) OVER earlier, min(number) OVER earlier) AS best_before,
           if(is_high, max(number) OVER later, min(number) OVER later) AS best_after
    FROM numeric_writes
    WHERE number IS NOT NULL AND (ends_with(stat_key, '-high') OR ends_with(stat_key, '-low'))
    WINDOW earlier AS (PARTITION BY stat_key ORDER BY write_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY stat_key ORDER BY write_seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT write_seq, stat_key, written_value, best_before,
       coalesce(if(is_high, best_after >= best_before, best_after <= best_before), false) AS repaired
FROM history
WHERE if(is_high, written_value < best_before, written_value > best_before)
