SELECT id, start_ms, start_ms + 300000 AS end_ms, count(*) AS n_readings, avg(temperature) AS average
FROM (SELECT *, (epoch_us(msg_ts) // 60000000 - unnest(range(5))) * 60000 AS start_ms FROM {{decode_readings}})
WHERE start_ms >= 0
GROUP BY ALL
