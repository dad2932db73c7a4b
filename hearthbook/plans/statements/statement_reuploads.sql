WITH contents AS (
    SELECT file_id, list((line_no, line_text) ORDER BY line_no) AS content
    FROM (SELECT DISTINCT * FROM statement_lines)
    GROUP BY file_id
)
SELECT
    file_id,
    first(file_id) OVER (alike ORDER BY uploaded_at, file_id) AS original_file_id,
    original_file_id <> file_id AS is_reupload,
    count(*) OVER alike AS copy_count,
    ifnull(len(content), 0) AS line_count
FROM statement_files
LEFT JOIN contents USING (file_id)
WINDOW alike AS (PARTITION BY source_name, content)
