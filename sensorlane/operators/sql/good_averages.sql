-- The distinct average messages that are null or decode well, with their values.
WITH messages AS (SELECT DISTINCT * FROM average_messages),
objects AS MATERIALIZED (
    SELECT *
    FROM messages
    WHERE json_valid(msg_value)
        AND regexp_matches(msg_value, '^\s*\{')
        AND NOT regexp_matches(regexp_replace(msg_value, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
)
SELECT
    partition_no, msg_offset, msg_key,
    try_cast(coalesce(msg_value ->> 'average', '0') AS DOUBLE) AS average,
    try_cast(coalesce(msg_value ->> 'start', '0') AS BIGINT) AS start_ms,
    try_cast(coalesce(msg_value ->> 'end', '0') AS BIGINT) AS end_ms
FROM objects
WHERE (
        coalesce(json_type(msg_value, 'average'), 'NULL') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
        OR (msg_value ->> 'average') IN ('NaN', 'Infinity', '-Infinity')
    )
    AND coalesce(json_type(msg_value, 'start'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
    AND coalesce(json_type(msg_value, 'end'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
UNION ALL
SELECT partition_no, msg_offset, msg_key, NULL, NULL, NULL FROM messages WHERE msg_value IS NULL
