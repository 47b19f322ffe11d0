SELECT partition_no, msg_offset, id, '# detected in ' || description AS message
FROM {{described_readings}}
WHERE starts_with(id, '#')
