SELECT msg_offset, msg_ts, msg_key, msg_value
FROM allowed_changes
WHERE msg_key IS NOT NULL AND (
    msg_offset IN (SELECT msg_offset FROM {{allowed_table_latest}})
    OR msg_offset >= (
        SELECT min(msg_offset) FROM allowed_changes
        WHERE msg_ts > (SELECT max(msg_ts) - INTERVAL 24 HOUR FROM allowed_changes)
    )
)
