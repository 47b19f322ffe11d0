SELECT partition_no, msg_offset, msg_ts, msg_key, allowed_since
FROM {{decode_readings}}
JOIN (SELECT msg_value AS msg_key, min(msg_ts) AS allowed_since FROM allowed_ids GROUP BY msg_value) USING (msg_key)
WHERE msg_ts >= allowed_since
