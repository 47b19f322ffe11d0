SELECT partition_no, msg_offset, msg_ts, msg_key, msg_value, reason
FROM {{decoded_messages}}
WHERE reason IS NOT NULL
