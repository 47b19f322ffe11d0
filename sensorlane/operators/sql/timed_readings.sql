-- Every keyed reading with the stream time of its partition at its offset.
SELECT *, max(epoch_us(msg_ts) // 1000) OVER (PARTITION BY partition_no ORDER BY msg_offset) AS stream_ms
FROM {{decode_readings}}
WHERE msg_key IS NOT NULL
