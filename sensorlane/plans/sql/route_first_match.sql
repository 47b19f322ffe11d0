SELECT
    partition_no, msg_offset, msg_key,
    CASE
        WHEN voltage < 3 THEN 'low_voltage'
        WHEN starts_with(id, '#') THEN 'hash_prefix'
        WHEN msg_key IN (SELECT msg_value FROM allowed_ids) THEN 'allowed'
    END AS branch
FROM {{decode_readings}}
WHERE branch IS NOT NULL
