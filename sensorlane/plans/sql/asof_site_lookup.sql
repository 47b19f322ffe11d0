WITH per_instant AS (
    SELECT * FROM allowed_changes QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY msg_key, msg_ts)
)
SELECT
    partition_no, reading.msg_offset, reading.msg_key,
    change.msg_offset AS change_offset, change.msg_value AS site, change.msg_value IS NOT NULL AS valid
FROM {{decode_readings}} AS reading
ASOF LEFT JOIN per_instant AS change ON reading.msg_key = change.msg_key AND reading.msg_ts >= change.msg_ts
WHERE reading.msg_key IS NOT NULL
