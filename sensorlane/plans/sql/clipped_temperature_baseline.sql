WITH RECURSIVE passes AS (
    SELECT sensor_id, count(*) AS n_values, 0 AS n_rounds, list(temperature) AS kept
    FROM {{usable_temperatures}}
    GROUP BY sensor_id
    UNION ALL
    SELECT sensor_id, n_values, n_rounds + 1, [t FOR t IN kept IF abs(t - mean) <= reach] AS still_kept
    FROM (SELECT *, list_avg(kept) AS mean, 3 * coalesce(list_stddev_samp(kept), 0) + 1e-9 AS reach FROM passes)
    WHERE n_rounds < 10 AND len(still_kept) < len(kept)
)
SELECT
    sensor_id, len(kept) AS n_kept, n_values - len(kept) AS n_discarded, n_rounds,
    list_avg(kept) AS baseline, list_min(kept) AS lowest, list_max(kept) AS highest
FROM passes
QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY sensor_id)
