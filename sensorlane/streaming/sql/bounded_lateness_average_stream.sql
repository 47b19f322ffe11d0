WITH timed AS (
    SELECT *, max(epoch_us(sent_at) // 1000) OVER (ORDER BY submission_id) AS stream_ms
    FROM (SELECT DISTINCT * FROM sensor_submissions WHERE sensor_id IS NOT NULL AND isfinite(temperature))
)
SELECT sensor_id, start_ms, start_ms + 21600000 AS end_ms, count(*) AS n_readings, avg(temperature) AS average
FROM (SELECT *, (epoch_us(sent_at) // 3600000000 - unnest(range(6))) * 3600000 AS start_ms FROM timed)
WHERE start_ms >= 0 AND start_ms + 21600000 + 3600000 > stream_ms
GROUP BY sensor_id, start_ms
