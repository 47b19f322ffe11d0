-- The hourly mean temperatures of the sensors that have a current site.
SELECT sensor_id, site, hour_start, reading_date, avg(temperature) AS cell
FROM {{usable_temperatures}}
JOIN {{allowed_table_latest}} ON msg_key = sensor_id
GROUP BY ALL
