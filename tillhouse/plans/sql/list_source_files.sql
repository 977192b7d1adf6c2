-- uses: feed_layouts
SELECT file_path, file_path[:3] AS source_system, file_id, uploaded_at AT TIME ZONE 'UTC' AS uploaded_at,
       (SELECT coalesce(sum(strlen(line_text) + 1), 0) FROM landing_lines l WHERE l.file_id = f.file_id)::BIGINT
           AS size_bytes,
       table_name
FROM landing_files f LEFT JOIN feed_layouts USING (file_path)
WHERE file_path[:4] IN ('CRM/', 'ERP/')
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY f.uploaded_at DESC, file_id DESC) = 1
