SELECT
    msg_key,
    count(*) AS n_partitions,
    first(partition_no ORDER BY n DESC, partition_no) AS home_partition,
    sum(n)::BIGINT AS n_messages,
    (sum(n) - max(n))::BIGINT AS n_strays
FROM (SELECT msg_key, partition_no, count(*) AS n FROM sensor_messages WHERE msg_key IS NOT NULL GROUP BY ALL)
GROUP BY msg_key
HAVING count(*) > 1
