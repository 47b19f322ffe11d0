WITH graces AS (
    SELECT unnest([0, 30, 60, 300, 900, 3600]) AS grace_s
), per_window AS (
    SELECT grace_s, msg_key, start_ms, count(*) AS n, count(*) FILTER (end_ms + grace_s * 1000 <= stream_ms) AS dropped
    FROM (SELECT *, unnest((SELECT list(grace_s) FROM graces)) AS grace_s FROM {{window_updates}})
    GROUP BY ALL
)
SELECT
    grace_s,
    coalesce(sum(n), 0)::BIGINT AS n_updates,
    coalesce(sum(dropped), 0)::BIGINT AS n_dropped,
    count(*) FILTER (dropped > 0) AS n_windows_hit,
    count(*) FILTER (dropped = n) AS n_windows_lost
FROM graces
LEFT JOIN per_window USING (grace_s)
GROUP BY ALL
