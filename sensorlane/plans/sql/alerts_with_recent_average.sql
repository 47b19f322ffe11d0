WITH alerts AS (
    SELECT *, epoch_us(msg_ts) // 60000000 * 60000 - 300000 AS start_ms FROM {{decode_readings}} WHERE voltage < 3
)
SELECT partition_no, msg_offset, msg_key, voltage, start_ms, coalesce(n_readings, 0) AS n_readings, average
FROM alerts
LEFT JOIN {{hopping_average_backfill}} USING (msg_key, start_ms)
