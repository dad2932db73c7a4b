-- uses: parsed_lines
SELECT file_id, line_no, source_name, verdict AS reason, line_text
FROM parsed_lines
WHERE verdict NOT IN ('accepted', 'skipped')
