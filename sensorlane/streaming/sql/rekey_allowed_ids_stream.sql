SELECT msg_offset, msg_ts, msg_value AS msg_key, msg_value
FROM allowed_ids
