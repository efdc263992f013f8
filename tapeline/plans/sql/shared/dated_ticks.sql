-- Every row of ticks, with the UTC dates of its trade and of its arrival.
SELECT *,
       CASE WHEN ts BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(ts)::DATE END AS trade_date,
       make_timestamp(epoch_us(received_at))::DATE AS arrival_date
FROM ticks
