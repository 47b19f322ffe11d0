WITH newest AS (
    SELECT file_id FROM allowed_id_files
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY uploaded_at DESC, file_id DESC) = 1
), wanted AS (
    SELECT msg_value AS sensor_id, count(DISTINCT file_id) AS n_files
    FROM {{load_allowed_id_files}}
    JOIN newest USING (file_id)
    WHERE msg_value <> ''
    GROUP BY ALL
), present AS (
    SELECT msg_key AS sensor_id, site AS old_site FROM {{allowed_table_latest}}
)
SELECT sensor_id, 'add' AS action, NULL AS old_site, n_files FROM wanted ANTI JOIN present USING (sensor_id)
UNION ALL
SELECT sensor_id, 'delete', old_site, 0 FROM present ANTI JOIN wanted USING (sensor_id)
