-- What a lookup of each key gives after the last write.
SELECT stat_key, arg_max(coalesce(number, 0), write_seq) AS stat_value FROM numeric_writes GROUP BY ALL
