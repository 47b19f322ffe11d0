-- Every keyed reading once for each five-minute window that holds it.
SELECT *, start_ms + 300000 AS end_ms
FROM (SELECT *, (epoch_us(msg_ts) // 60000000 - unnest(range(5))) * 60000 AS start_ms FROM {{timed_readings}})
WHERE start_ms >= 0
