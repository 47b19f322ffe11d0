WITH RECURSIVE pairs AS (
    SELECT msg_key, id FROM {{decode_readings}} WHERE msg_key <> id AND msg_key <> '' AND id <> ''
), links AS (
    SELECT DISTINCT unnest([msg_key, id]) AS here, unnest([id, msg_key]) AS there FROM pairs
), reachable AS (
    -- Only a name that comes before all its neighbours can be the first of its group.
    SELECT here AS origin, here FROM links GROUP BY here HAVING here < min(there)
    UNION
    SELECT origin, there FROM reachable JOIN links USING (here)
)
SELECT here AS sensor_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reachable
GROUP BY here
