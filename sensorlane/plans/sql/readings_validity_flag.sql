SELECT partition_no, reading.msg_offset, msg_key, site, site IS NOT NULL AS valid
FROM {{decode_readings}} AS reading
LEFT JOIN {{allowed_table_latest}} USING (msg_key)
WHERE msg_key IS NOT NULL
