SELECT msg_key, start_ms, end_ms, sum(temperature) AS temperature_sum, count(*) AS n_readings
FROM {{window_updates}}
GROUP BY ALL
