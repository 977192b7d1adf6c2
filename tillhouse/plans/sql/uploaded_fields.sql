-- The data lines of all uploads to a feed's path, split into the list f, beside the feed's layout.
-- uses: feed_layouts
SELECT file_id, line_no, table_name, line_text, names, kinds,
       [nullif(field, '') FOR field IN string_split(regexp_replace(line_text, '\r\z', ''), ',')] AS f
FROM landing_lines JOIN landing_files USING (file_id) JOIN feed_layouts USING (file_path)
WHERE line_no > 1
