SELECT
    submission_id, sensor_id, sent_at AS replaced_at, voltage_before, voltage AS voltage_after,
    voltage_before < 3 AS was_low,
    lag(sent_at) OVER (PARTITION BY sensor_id ORDER BY sent_at, submission_id) AS previous_replaced_at
FROM {{usable_voltages}}
WHERE voltage - voltage_before > 0.5
