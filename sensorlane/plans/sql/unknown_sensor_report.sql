SELECT
    msg_key, count(*) AS n_readings, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts,
    (
        SELECT min(listed.msg_value) FROM allowed_ids AS listed
        WHERE translate(trim(listed.msg_value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            = translate(trim(reading.msg_key, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    ) AS near_match
FROM {{decode_readings}} AS reading
WHERE msg_key IS NOT NULL AND NOT EXISTS (FROM allowed_ids WHERE msg_value = reading.msg_key)
GROUP BY msg_key
