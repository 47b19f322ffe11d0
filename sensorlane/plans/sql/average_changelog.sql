SELECT
    partition_no, msg_offset, start_ms, end_ms, msg_key,
    count(*) OVER so_far AS n_readings, avg(temperature) OVER so_far AS average
FROM {{window_updates}}
WHERE end_ms > stream_ms
WINDOW so_far AS (PARTITION BY partition_no, msg_key, start_ms ORDER BY msg_offset)
