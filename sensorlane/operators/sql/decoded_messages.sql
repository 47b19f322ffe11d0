-- Every sensor message with its values, and the reason if it is rejected.
WITH payloads AS (
    SELECT
        partition_no,
        msg_offset,
        true AS is_object,
        max(text) FILTER (field_name = 'id' AND kind IN ('VARCHAR', 'BIGINT', 'UBIGINT')) AS id,
        max(text) FILTER (field_name = 'temperature') AS temperature_text,
        max(text) FILTER (field_name = 'voltage') AS voltage_text,
        bool_and(regexp_full_match(text, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN|-?Infinity'))
            FILTER (field_name IN ('temperature', 'voltage')) AS good_numbers
    FROM {{payload_fields}}
    GROUP BY partition_no, msg_offset
)
SELECT
    partition_no, msg_offset, msg_ts, msg_key, msg_value, id, good_numbers,
    try_cast(coalesce(temperature_text, '0') AS DOUBLE) AS temperature,
    try_cast(coalesce(voltage_text, '0') AS DOUBLE) AS voltage,
    temperature_text IS NULL AS default_temperature,
    voltage_text IS NULL AS default_voltage,
    CASE
        WHEN msg_value IS NULL THEN 'null_value'
        WHEN is_object IS NULL THEN 'malformed'
        WHEN id IS NULL THEN 'bad_id'
        WHEN NOT good_numbers THEN 'bad_number'
    END AS reason
FROM sensor_messages
LEFT JOIN payloads USING (partition_no, msg_offset)
