SELECT msg_seq, pos, symbol, price, coalesce(h.stat_value, 0) AS high, coalesce(l.stat_value, 0) AS low,
       coalesce(c.stat_value, 0) AS previous_close
FROM (SELECT DISTINCT *, strftime(arrival_date, '%Y%m%d') || '-' || symbol AS prefix FROM dated_ticks)
ASOF LEFT JOIN value_history h ON h.stat_key = prefix || '-high' AND received_at >= h.written_at
ASOF LEFT JOIN value_history l ON l.stat_key = prefix || '-low' AND received_at >= l.written_at
ASOF LEFT JOIN value_history c ON c.stat_key = prefix || '-pc' AND received_at >= c.written_at
