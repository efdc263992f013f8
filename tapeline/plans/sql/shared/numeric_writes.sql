-- The write log, with each value as a number if it is a finite decimal one.
SELECT *,
       CASE WHEN regexp_full_match(stat_value, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(TRY_CAST(trim(stat_value) AS DOUBLE))
            THEN TRY_CAST(trim(stat_value) AS DOUBLE) END AS number
FROM stat_writes
