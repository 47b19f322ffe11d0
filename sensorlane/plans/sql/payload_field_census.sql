SELECT
    field_name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    field_name IN ('id', 'temperature', 'voltage') AS declared,
    count(*) AS n_messages, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts
FROM {{payload_fields}}
WHERE field_name IS NOT NULL
GROUP BY ALL
