WITH sensor_messages AS (FROM old_sensor_messages),
counted AS MATERIALIZED (FROM {{window_updates}} WHERE end_ms > stream_ms),
running AS (
    SELECT msg_key, start_ms, end_ms, count(*) OVER so_far AS n, sum(temperature) OVER so_far / n AS mean
    FROM counted
    WINDOW so_far AS (PARTITION BY msg_key, start_ms ORDER BY msg_offset, partition_no)
),
compared AS (
    SELECT *, if(
        isfinite(mean) AND isfinite(average),
        abs(mean - average) <= 1e-9 * greatest(1, abs(mean), abs(average)),
        mean IS NOT DISTINCT FROM average
    ) AS agrees
    FROM running
    FULL JOIN {{latest_average_upsert_stream}} USING (msg_key, start_ms, end_ms)
)
SELECT
    msg_key, start_ms, end_ms,
    CASE
        WHEN max(msg_offset) IS NULL THEN 'missing'
        WHEN max(n) IS NULL THEN 'unexpected'
        WHEN bool_or(agrees) THEN 'stale'
        ELSE 'wrong'
    END AS status,
    count(n) AS n_readings,
    arg_max(mean, n) AS expected_average,
    any_value(average) AS published_average,
    max(msg_offset) AS published_offset
FROM compared
GROUP BY msg_key, start_ms, end_ms
HAVING arg_max(agrees, n) IS NOT TRUE
