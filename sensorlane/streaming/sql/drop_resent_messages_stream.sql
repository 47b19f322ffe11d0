SELECT partition_no, min(msg_offset) AS msg_offset, msg_ts, msg_key, msg_value
FROM sensor_messages
GROUP BY ALL
