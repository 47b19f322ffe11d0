WITH holds AS (
    SELECT
        sensor_id, temperature, epoch_us(sent_at) // 1000 AS from_ms,
        epoch_us(lead(sent_at) OVER (PARTITION BY sensor_id ORDER BY sent_at, submission_id)) // 1000 AS next_ms
    FROM {{usable_temperatures}}
    QUALIFY next_ms IS NOT NULL
), per_day AS (
    SELECT *, least(next_ms, from_ms + 10800000, day_ms + 86400000) - greatest(from_ms, day_ms) AS held_ms
    FROM (SELECT *, (from_ms // 86400000 + unnest([0, 1])) * 86400000 AS day_ms FROM holds)
)
SELECT
    sensor_id, make_timestamp(day_ms * 1000)::DATE AS reading_date,
    sum(held_ms)::BIGINT AS covered_ms, sum(temperature * held_ms) / sum(held_ms) AS average
FROM per_day
WHERE held_ms > 0
GROUP BY ALL
