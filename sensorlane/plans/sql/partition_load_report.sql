WITH per_key AS (
    SELECT
        partition_no, to_timestamp(epoch_us(msg_ts) // 60000000 * 60) AS minute_start, msg_key,
        count(*) AS n, sum(strlen(concat(msg_key, msg_value))) AS size
    FROM sensor_messages
    GROUP BY ALL
)
SELECT
    partition_no, minute_start, sum(n)::BIGINT AS n_messages, sum(size)::BIGINT AS n_bytes, count(msg_key) AS n_keys,
    any_value(msg_key ORDER BY n DESC, msg_key) AS top_key,
    coalesce(max(n) FILTER (msg_key IS NOT NULL), 0) AS top_key_messages
FROM per_key
GROUP BY ALL
