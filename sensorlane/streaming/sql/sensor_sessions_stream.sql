WITH marked AS (
    SELECT *, msg_ts > lag(msg_ts) OVER (PARTITION BY msg_key ORDER BY msg_ts) + INTERVAL 300 SECOND AS after_pause
    FROM {{decode_readings}}
    WHERE msg_key IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY msg_key ORDER BY msg_ts) AS session_no FROM marked
)
SELECT
    msg_key, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts, count(*) AS n_readings,
    (SELECT max(msg_ts) FROM marked) > max(msg_ts) + INTERVAL 300 SECOND AS timed_out
FROM numbered
GROUP BY msg_key, session_no
