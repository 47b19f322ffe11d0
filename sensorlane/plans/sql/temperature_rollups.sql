WITH periods AS (
    SELECT *, 'hour' AS grain, hour_start AS period_start FROM {{usable_temperatures}}
    UNION ALL
    SELECT *, 'day', to_timestamp(epoch(reading_date)) FROM {{usable_temperatures}}
)
SELECT
    sensor_id, grain, period_start, count(*) AS n_readings,
    avg(temperature) AS average, min(temperature) AS lowest, max(temperature) AS highest,
    first(temperature ORDER BY sent_at, submission_id) AS first_temperature,
    last(temperature ORDER BY sent_at, submission_id) AS last_temperature
FROM periods
GROUP BY ALL
