SELECT subscriber, partition_no, msg_offset, id
FROM {{decode_readings}}
JOIN {{subscriber_lag}} USING (partition_no)
WHERE next_offset IS NULL OR msg_offset >= next_offset
