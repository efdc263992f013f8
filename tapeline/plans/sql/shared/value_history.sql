-- What a lookup of each key gives from each moment at which it was written.
SELECT stat_key, written_at, arg_max(coalesce(number, 0), write_seq) AS stat_value FROM numeric_writes GROUP BY ALL
