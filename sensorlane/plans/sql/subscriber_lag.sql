WITH positions AS (
    SELECT * FROM subscriber_commits QUALIFY commit_id = max(commit_id) OVER (PARTITION BY subscriber, partition_no)
), offered AS (
    SELECT *, unnest((SELECT list(DISTINCT subscriber) FROM subscriber_commits)) AS subscriber FROM sensor_messages
)
SELECT
    subscriber, partition_no, next_offset,
    count(*) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS n_unread,
    min(msg_ts) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS oldest_unread_ts
FROM offered
LEFT JOIN positions USING (subscriber, partition_no)
GROUP BY ALL
