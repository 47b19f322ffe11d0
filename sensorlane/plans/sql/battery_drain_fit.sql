WITH numbered AS (
    SELECT
        *,
        count(*) FILTER (voltage - voltage_before > 0.5)
            OVER (PARTITION BY sensor_id ORDER BY sent_at, submission_id) AS battery_no,
        epoch_us(sent_at) - max(epoch_us(sent_at)) OVER (PARTITION BY sensor_id) AS from_last_us
    FROM {{usable_voltages}}
), fits AS (
    SELECT
        sensor_id, count(*) AS n_readings,
        regr_slope(voltage, from_last_us / 86400e6) AS volts_per_day,
        regr_intercept(voltage, from_last_us / 86400e6) AS fitted_voltage
    FROM (FROM numbered QUALIFY battery_no = max(battery_no) OVER (PARTITION BY sensor_id))
    GROUP BY sensor_id
    HAVING count(*) >= 5 AND min(from_last_us) <= -3600e6
)
SELECT
    *,
    CASE WHEN fitted_voltage < 3 THEN 0 WHEN volts_per_day < -0.001 THEN (3 - fitted_voltage) / volts_per_day END
        AS days_left
FROM fits
