-- uses: upload_findings
SELECT file_id, file_path, table_name, data_lines, bad_lines,
       CASE WHEN table_name IS NULL THEN 'ignored'
            WHEN bad_lines > 0 THEN 'failed'
            WHEN row_number() OVER (PARTITION BY file_path, content ORDER BY uploaded_at, file_id) > 1
                THEN 'unchanged'
            ELSE 'loaded' END AS status,
       if(status = 'loaded', data_lines, 0) AS rows_loaded
FROM upload_findings
