SELECT DISTINCT msg_seq, pos, symbol, ts,
       CASE WHEN abs(ts::HUGEINT * 1000 - epoch_us(received_at)) <= 604800000000 THEN 'millis'
            WHEN abs(ts::HUGEINT * 1000000 - epoch_us(received_at)) <= 604800000000 THEN 'seconds'
            ELSE 'arrival' END AS time_source,
       make_timestamp(CASE time_source WHEN 'millis' THEN ts * 1000 WHEN 'seconds' THEN ts * 1000000
                      ELSE epoch_us(received_at) END) AS event_time,
       event_time::DATE AS trade_date
FROM ticks
