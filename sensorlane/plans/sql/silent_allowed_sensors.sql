WITH last_seen AS (
    SELECT msg_key, max(msg_ts) AS last_ts FROM {{decode_readings}} WHERE msg_key IS NOT NULL GROUP BY ALL
)
SELECT msg_key, site, if(last_ts IS NULL, 'never_seen', 'silent') AS status, last_ts
FROM {{allowed_table_latest}}
LEFT JOIN last_seen USING (msg_key)
WHERE last_ts IS NULL OR last_ts < (SELECT max(last_ts) - INTERVAL 900 SECOND FROM last_seen)
