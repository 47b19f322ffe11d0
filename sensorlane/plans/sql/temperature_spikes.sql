SELECT submission_id, sensor_id, sent_at, temperature, median(temperature) OVER around AS local_median
FROM {{usable_temperatures}}
WINDOW around AS (PARTITION BY sensor_id ORDER BY sent_at, submission_id ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
QUALIFY count(*) OVER around = 5 AND abs(temperature - local_median) > 5
