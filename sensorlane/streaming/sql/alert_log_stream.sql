SELECT partition_no, msg_offset, msg_key, 'writing message to LOW_VOLTAGE_ALERT topic: ' || alert AS message
FROM {{low_voltage_alert_stream}}
