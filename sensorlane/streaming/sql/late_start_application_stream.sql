WITH backlog_ends AS (
    SELECT partition_no, min(msg_offset) AS backlog_end
    FROM sensor_messages
    WHERE epoch_us(msg_ts) >= epoch_us(TIMESTAMP '2025-03-11')
    GROUP BY partition_no
)
SELECT 'received' AS output_name, partition_no, msg_offset, message
FROM {{received_log_stream}}
JOIN backlog_ends USING (partition_no)
WHERE msg_offset >= backlog_end
UNION ALL
SELECT 'hash_prefix', partition_no, msg_offset, message FROM {{hash_prefix_log_stream}}
UNION ALL
SELECT 'alert', partition_no, msg_offset, alert FROM {{low_voltage_alert_stream}}
UNION ALL
SELECT 'valid', partition_no, msg_offset, message FROM {{valid_sensor_log_stream}}
