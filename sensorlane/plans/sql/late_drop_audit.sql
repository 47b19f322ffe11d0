WITH per_reading AS (
    SELECT
        partition_no, msg_offset, msg_key, stream_ms - epoch_us(msg_ts) // 1000 AS lateness_ms,
        count(*) AS n_windows, count(*) FILTER (end_ms <= stream_ms) AS dropped
    FROM {{window_updates}}
    GROUP BY ALL
)
SELECT
    msg_key,
    count(*) AS n_readings,
    sum(dropped)::BIGINT AS n_dropped_updates,
    count(*) FILTER (dropped > 0 AND dropped < n_windows) AS n_partly_dropped,
    count(*) FILTER (dropped = n_windows) AS n_fully_dropped,
    max(lateness_ms) AS max_lateness_ms
FROM per_reading
GROUP BY ALL
