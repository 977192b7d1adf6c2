-- The data lines of the loaded uploads, as lists of fields.
-- uses: uploaded_fields, loaded_uploads
SELECT table_name, file_id, arrival, line_no, f FROM loaded_uploads JOIN uploaded_fields USING (file_id)
