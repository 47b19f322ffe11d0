WITH points AS (
    SELECT sensor_id, epoch_us(sent_at) AS at_us, arg_max(temperature, submission_id) AS degrees
    FROM {{usable_temperatures}}
    GROUP BY ALL
), grid AS (
    SELECT DISTINCT sensor_id, (at_us // 3600000000 + unnest(range(7))) * 3600000000 AS grid_us FROM points
)
SELECT
    grid.sensor_id,
    to_timestamp(grid_us // 1000000) AS grid_ts,
    earlier.degrees + if(
        earlier.at_us = grid_us, 0,
        (later.degrees - earlier.degrees) * (grid_us - earlier.at_us) / (later.at_us - earlier.at_us)
    ) AS temperature,
    earlier.at_us <> grid_us AS interpolated
FROM grid
ASOF JOIN points AS earlier ON grid.sensor_id = earlier.sensor_id AND grid_us >= earlier.at_us
ASOF JOIN points AS later ON grid.sensor_id = later.sensor_id AND grid_us <= later.at_us
WHERE later.at_us - earlier.at_us <= 21600000000
