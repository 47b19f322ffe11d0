SELECT
    sensor_id AS msg_key, 'Low voltage detected for sensor ' || sensor_id AS alert,
    count(DISTINCT submission_id) AS n_alerts, min(sent_at) AS first_ts, max(sent_at) AS last_ts
FROM sensor_submissions
WHERE sensor_id IS NOT NULL AND coalesce(voltage, 0) < 3
GROUP BY sensor_id
