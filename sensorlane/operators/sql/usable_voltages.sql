-- The submissions with a sensor and a finite voltage, each once, with the voltage before and the time after.
SELECT *, lag(voltage) OVER in_time AS voltage_before, lead(sent_at) OVER in_time AS next_at
FROM (SELECT DISTINCT submission_id, sent_at, sensor_id, voltage FROM sensor_submissions)
WHERE sensor_id IS NOT NULL AND isfinite(voltage)
WINDOW in_time AS (PARTITION BY sensor_id ORDER BY sent_at, submission_id)
