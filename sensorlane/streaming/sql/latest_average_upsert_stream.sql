SELECT msg_key, start_ms, end_ms, average, msg_offset
FROM {{good_averages}}
WHERE msg_key IS NOT NULL AND average IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY msg_key, start_ms, end_ms ORDER BY msg_offset DESC, partition_no DESC) = 1
