SELECT partition_no, reading.msg_offset, msg_key, site, temperature, voltage
FROM {{decode_readings}} AS reading
JOIN {{allowed_table_latest}} USING (msg_key)
