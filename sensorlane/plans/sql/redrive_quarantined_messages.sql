WITH judged AS (
    SELECT *, CASE
        WHEN reason <> 'bad_id' OR msg_key IS NULL THEN reason
        WHEN NOT good_numbers THEN 'bad_number'
    END AS new_reason
    FROM {{decoded_messages}}
    WHERE reason IS NOT NULL
)
SELECT
    partition_no, msg_offset, msg_ts, msg_key,
    if(new_reason IS NULL, 'recovered', 'kept') AS outcome,
    new_reason AS reason,
    if(new_reason IS NULL, msg_key, NULL) AS id,
    if(new_reason IS NULL, temperature, NULL) AS temperature,
    if(new_reason IS NULL, voltage, NULL) AS voltage
FROM judged
