WITH windows AS (
    SELECT msg_key, count(*) AS n_windows FROM {{no_grace_replay}} GROUP BY ALL
)
SELECT
    msg_key,
    count(*) FILTER (reason IS NULL) AS n_received,
    count(*) FILTER (reason IS NULL AND starts_with(id, '#')) AS n_hash_prefix,
    count(*) FILTER (reason IS NULL AND voltage < 3) AS n_alerts,
    count(*) FILTER (reason IS NULL AND msg_key IN (SELECT msg_value FROM allowed_ids)) AS n_valid,
    coalesce(max(n_windows), 0) AS n_windows,
    count(reason) AS n_rejected
FROM {{decoded_messages}}
LEFT JOIN windows USING (msg_key)
WHERE msg_key IS NOT NULL
GROUP BY msg_key
