SELECT
    msg_key,
    count(*) AS n_messages,
    count(reason) AS n_rejected,
    count(*) FILTER (reason IS NULL AND default_voltage) AS n_default_voltage,
    count(*) FILTER (reason IS NULL AND default_temperature) AS n_default_temperature,
    count(*) FILTER (reason IS NULL AND NOT (isfinite(temperature) AND isfinite(voltage))) AS n_not_finite,
    count(*) FILTER (reason IS NULL AND id <> msg_key) AS n_id_mismatch
FROM {{decoded_messages}}
WHERE msg_key IS NOT NULL
GROUP BY ALL
