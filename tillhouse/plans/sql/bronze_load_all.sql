-- uses: daily_outcomes, starting_rows
SELECT run_date, table_name, file_id, status, rows_loaded,
       (starting_rows + sum(rows_loaded) OVER (PARTITION BY table_name ORDER BY run_date))::BIGINT AS table_rows
FROM daily_outcomes JOIN starting_rows USING (table_name)
