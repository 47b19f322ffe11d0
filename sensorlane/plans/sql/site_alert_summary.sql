SELECT
    site, to_timestamp(epoch_us(reading.msg_ts) // 3600000000 * 3600) AS hour_start,
    count(*) AS n_readings,
    count(*) FILTER (voltage < 3) AS n_alerts,
    count(DISTINCT msg_key) AS n_sensors,
    count(DISTINCT msg_key) FILTER (voltage < 3) AS n_alerting_sensors,
    min(voltage) FILTER (voltage < 3) AS lowest_voltage,
    first(msg_key ORDER BY voltage, msg_key) FILTER (voltage < 3) AS worst_key
FROM {{decode_readings}} AS reading
JOIN {{allowed_table_latest}} USING (msg_key)
GROUP BY ALL
