WITH RECURSIVE alerts AS MATERIALIZED (
    SELECT * FROM {{low_voltage_alert_stream}} WHERE msg_key IS NOT NULL
), passed AS (
    (SELECT * FROM alerts QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY partition_no, msg_key))
    UNION ALL
    (
        SELECT alerts.*
        FROM alerts
        JOIN passed USING (partition_no, msg_key)
        WHERE alerts.msg_offset > passed.msg_offset AND alerts.msg_ts >= passed.msg_ts + INTERVAL 600 SECOND
        QUALIFY alerts.msg_offset = min(alerts.msg_offset) OVER (PARTITION BY partition_no, msg_key)
    )
)
SELECT * FROM passed
