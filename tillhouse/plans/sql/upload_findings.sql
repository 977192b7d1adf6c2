-- Each upload with its line counts, its first defect and a digest of its content.
-- uses: feed_line_validation
SELECT file_id, file_path, uploaded_at, table_name, coalesce(content, '') AS content,
       coalesce(data_lines, 0) AS data_lines, coalesce(bad_lines, 0) AS bad_lines, first_bad_line, first_reason
FROM landing_files
LEFT JOIN feed_layouts USING (file_path)
LEFT JOIN (
    SELECT file_id, count(*) FILTER (line_no > 1) AS data_lines,
           sha256(string_agg(line_no || ':' || line_text, chr(10) ORDER BY line_no)) AS content
    FROM landing_lines GROUP BY file_id
) USING (file_id)
LEFT JOIN (
    SELECT file_id, count(*) AS bad_lines, min(line_no) AS first_bad_line, arg_min(reason, line_no) AS first_reason
    FROM feed_line_validation GROUP BY file_id
) USING (file_id)
