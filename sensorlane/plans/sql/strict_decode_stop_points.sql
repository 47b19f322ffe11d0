WITH marked AS (
    SELECT *, min(msg_offset) FILTER (reason IS NOT NULL) OVER (PARTITION BY partition_no) AS stop_offset
    FROM {{decoded_messages}}
)
SELECT
    partition_no, stop_offset,
    max(reason) FILTER (msg_offset = stop_offset) AS reason,
    count(*) FILTER (stop_offset IS NULL OR msg_offset < stop_offset) AS n_before,
    count(*) FILTER (msg_offset >= stop_offset) AS n_blocked
FROM marked
GROUP BY ALL
