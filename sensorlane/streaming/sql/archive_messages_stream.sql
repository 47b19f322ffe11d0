SELECT
    msg_ts - to_microseconds((epoch_us(msg_ts) % 3600000000 + 3600000000) % 3600000000) AS hour_start,
    partition_no, msg_offset, msg_ts, msg_key, msg_value
FROM sensor_messages
