WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY sensor_id ORDER BY sent_at, submission_id)
            - row_number() OVER (PARTITION BY sensor_id, temperature ORDER BY sent_at, submission_id) AS run_no
    FROM {{usable_temperatures}}
)
SELECT
    first(submission_id ORDER BY sent_at, submission_id) AS first_submission_id,
    sensor_id, min(sent_at) AS first_ts, max(sent_at) AS last_ts, count(*) AS n_readings, temperature
FROM numbered
GROUP BY sensor_id, temperature, run_no
HAVING count(*) >= 5
