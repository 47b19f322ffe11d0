SELECT partition_no, msg_offset, msg_ts, msg_key, 'Low voltage detected for sensor ' || id AS alert
FROM {{decode_readings}}
WHERE voltage < 3
