SELECT
    partition_no, msg_offset, if(msg_key IN (SELECT msg_value FROM allowed_ids), 'valid', 'invalid') AS branch,
    msg_key, id, temperature, voltage
FROM {{decode_readings}}
WHERE msg_key IS NOT NULL
