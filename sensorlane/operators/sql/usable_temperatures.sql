-- The submissions with a sensor and a finite temperature, each once, with their UTC hour and day.
SELECT DISTINCT
    submission_id, sent_at, sensor_id, temperature,
    to_timestamp(epoch_us(sent_at) // 3600000000 * 3600) AS hour_start,
    make_timestamp(epoch_us(sent_at))::DATE AS reading_date
FROM sensor_submissions
WHERE sensor_id IS NOT NULL AND isfinite(temperature)
