SELECT partition_no, msg_offset, 'received ' || description AS message
FROM {{described_readings}}
