SELECT partition_no, msg_key, start_ms, end_ms, count(*) AS n_readings, avg(temperature) AS average
FROM (SELECT *, max(stream_ms) OVER (PARTITION BY partition_no) AS final_ms FROM {{window_updates}})
WHERE stream_ms < end_ms + 120000 AND end_ms + 120000 <= final_ms
GROUP BY ALL
