SELECT
    partition_no, msg_key, start_ms, end_ms, count(*) AS n_readings,
    list_reduce(list(temperature ORDER BY msg_offset), lambda state, value: 0.8 * state + 0.2 * value) AS smoothed
FROM {{window_updates}}
WHERE isfinite(temperature)
GROUP BY partition_no, msg_key, start_ms, end_ms
