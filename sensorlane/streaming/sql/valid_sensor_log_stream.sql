SELECT partition_no, msg_offset, msg_key, 'This is a valid sensor. ' || description AS message
FROM {{described_readings}}
WHERE msg_key IN (SELECT msg_value FROM allowed_ids)
