WITH split AS (
    SELECT file_id, regexp_split_to_array(regexp_replace(file_text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS lines
    FROM allowed_id_files
    WHERE file_text <> ''
)
SELECT file_id, generate_subscripts(lines, 1) AS line_no, NULL::VARCHAR AS msg_key, unnest(lines) AS msg_value
FROM split
