WITH checked AS (
    SELECT *, CASE
        WHEN average - (highest + 1) > 1e-9 THEN 'warm'
        WHEN (lowest - 1) - average > 1e-9 THEN 'cold'
    END AS direction
    FROM {{closed_window_averages_stream}}
    JOIN {{clipped_temperature_baseline}} ON msg_key = sensor_id
    WHERE isfinite(average)
), runs AS (
    SELECT *, start_ms - 60000 * row_number() OVER (PARTITION BY partition_no, msg_key, direction ORDER BY start_ms) run
    FROM checked
    WHERE direction IS NOT NULL
)
SELECT
    partition_no, msg_key, min(start_ms) AS start_ms, max(end_ms) AS end_ms, direction, count(*) AS n_windows,
    if(direction = 'warm', max(average), min(average)) AS peak_average
FROM runs
GROUP BY partition_no, msg_key, direction, run
