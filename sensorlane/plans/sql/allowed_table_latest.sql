SELECT msg_key, msg_value AS site, msg_offset, msg_ts
FROM allowed_changes
WHERE msg_key IS NOT NULL
QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY msg_key) AND msg_value IS NOT NULL
