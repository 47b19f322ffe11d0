-- The top-level fields of the sensor messages that are one strictly valid JSON object, each by its last value.
-- DuckDB tolerates bare NaN, bare Infinity and trailing commas, so these are looked for outside of strings.
WITH objects AS MATERIALIZED (
    SELECT *
    FROM sensor_messages
    WHERE json_valid(msg_value)
        AND regexp_matches(msg_value, '^\s*\{')
        AND NOT regexp_matches(regexp_replace(msg_value, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
)
SELECT partition_no, msg_offset, msg_ts, field.key AS field_name, field.type AS kind, field.value ->> '$' AS text
FROM objects
LEFT JOIN json_each(msg_value) AS field ON true
QUALIFY row_number() OVER (PARTITION BY partition_no, msg_offset, field.key ORDER BY field.id DESC) = 1
