SELECT partition_no, msg_offset, msg_ts, msg_key, id, temperature, voltage
FROM {{decoded_messages}}
WHERE reason IS NULL
