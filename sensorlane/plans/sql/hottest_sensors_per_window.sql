SELECT
    start_ms,
    (row_number() OVER (PARTITION BY start_ms ORDER BY round(average, 6) DESC, msg_key))::INTEGER AS place,
    msg_key, average, n_readings
FROM {{hopping_average_backfill}}
WHERE isfinite(average)
QUALIFY place <= 10
