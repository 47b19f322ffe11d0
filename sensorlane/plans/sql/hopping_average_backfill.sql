SELECT msg_key, start_ms, end_ms, count(*) AS n_readings, avg(temperature) AS average
FROM {{window_updates}}
GROUP BY ALL
