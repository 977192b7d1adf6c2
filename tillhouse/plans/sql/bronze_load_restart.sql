-- uses: loaded_fields, starting_rows
SELECT file_id, table_name, count(*) AS row_count, sum(len(f) - list_count(f))::BIGINT AS null_values,
       (starting_rows + sum(count(*)) OVER (PARTITION BY table_name))::BIGINT AS table_rows
FROM loaded_fields JOIN starting_rows USING (table_name)
GROUP BY file_id, table_name, starting_rows
