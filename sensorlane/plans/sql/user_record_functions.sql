WITH reading AS MATERIALIZED {{decode_readings}},
allowed AS MATERIALIZED {{allowed_table_latest}}
SELECT
    partition_no, reading.msg_offset,
    split_part(site, '/', 1) AS new_key, id || '@' || site AS label, temperature * 1.8 + 32 AS fahrenheit
FROM reading
JOIN allowed USING (msg_key)
WHERE isfinite(temperature) AND temperature > 25
