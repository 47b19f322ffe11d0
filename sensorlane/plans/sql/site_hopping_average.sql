SELECT
    site, start_ms, end_ms,
    count(DISTINCT msg_key) AS n_sensors, count(*) AS n_readings, avg(temperature) AS average
FROM {{window_updates}}
JOIN {{asof_site_lookup}} USING (partition_no, msg_offset, msg_key)
WHERE valid AND isfinite(temperature)
GROUP BY ALL
