WITH lost AS (
    SELECT partition_no, end_ms, count(*) AS n FROM {{window_updates}} WHERE end_ms <= stream_ms GROUP BY ALL
), surrounded AS (
    SELECT *, list_sort(list(epoch_us(msg_ts) // 1000) OVER (
        PARTITION BY partition_no ORDER BY msg_offset ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING EXCLUDE CURRENT ROW
    )) AS around
    FROM {{timed_readings}}
), charged AS (
    SELECT n, msg_key, msg_ts, coalesce(epoch_us(msg_ts) // 1000 - around[len(around) // 2 + 1], 0) AS lead_ms
    FROM lost
    JOIN surrounded AS closer USING (partition_no)
    WHERE closer.stream_ms >= lost.end_ms
    QUALIFY row_number() OVER (PARTITION BY partition_no, end_ms ORDER BY msg_offset) = 1
)
SELECT
    msg_key,
    count(*) AS n_windows_closed,
    sum(n)::BIGINT AS n_dropped_updates,
    min(msg_ts) AS first_ts,
    max(msg_ts) AS last_ts,
    max(lead_ms) AS lead_ms,
    max(lead_ms) > 60000 AS clock_ahead
FROM charged
GROUP BY ALL
