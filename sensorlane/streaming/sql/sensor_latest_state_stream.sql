SELECT
    msg_key, msg_ts AS last_ts, temperature, voltage, voltage < 3 AS low_voltage,
    count(*) OVER (PARTITION BY msg_key) AS n_readings
FROM {{decode_readings}}
WHERE msg_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY msg_ts DESC, msg_offset DESC, partition_no DESC) = 1
