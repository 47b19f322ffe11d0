WITH compared AS (
    SELECT *, cell - median(cell) OVER peers AS deviation
    FROM {{site_cells}}
    WINDOW peers AS (PARTITION BY site, hour_start)
    QUALIFY count(*) OVER peers >= 3
)
SELECT
    sensor_id, reading_date, site,
    count(*) AS n_hours, avg(deviation) AS mean_deviation, max(abs(deviation)) AS max_deviation
FROM compared
GROUP BY ALL
