WITH per_instant AS (
    SELECT * FROM allowed_changes
    WHERE msg_key IS NOT NULL
    QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY msg_key, msg_ts)
), real_changes AS (
    SELECT * FROM per_instant
    QUALIFY msg_value IS DISTINCT FROM lag(msg_value) OVER (PARTITION BY msg_key ORDER BY msg_ts)
)
SELECT
    msg_key, msg_ts AS valid_from,
    lead(msg_ts) OVER (PARTITION BY msg_key ORDER BY msg_ts) AS valid_to,
    msg_value AS site
FROM real_changes
QUALIFY msg_value IS NOT NULL
