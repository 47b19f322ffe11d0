SELECT msg_key, start_ms, end_ms, max(msg_ts) AS msg_ts, avg(temperature) AS average
FROM {{window_updates}}
WHERE end_ms > stream_ms
GROUP BY msg_key, start_ms, end_ms
