WITH low AS (
    SELECT *, count(*) FILTER (voltage_before IS NULL OR voltage_before >= 3)
        OVER (PARTITION BY sensor_id ORDER BY sent_at, submission_id) AS episode_no
    FROM {{usable_voltages}}
    WHERE voltage < 3
)
SELECT
    sensor_id, episode_no, min(sent_at) AS first_ts, max(sent_at) AS last_ts, count(*) AS n_readings,
    min(voltage) AS lowest_voltage, last(next_at ORDER BY sent_at, submission_id) AS recovered_at
FROM low
GROUP BY ALL
