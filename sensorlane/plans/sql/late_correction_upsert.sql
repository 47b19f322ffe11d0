SELECT
    msg_key, start_ms, if(live.n_readings IS NULL, 'insert', 'update') AS action,
    live.n_readings AS old_count, live.average AS old_average,
    complete.n_readings AS new_count, complete.average AS new_average
FROM {{hopping_average_backfill}} AS complete
LEFT JOIN {{no_grace_replay}} AS live USING (msg_key, start_ms)
WHERE live.n_readings IS DISTINCT FROM complete.n_readings
