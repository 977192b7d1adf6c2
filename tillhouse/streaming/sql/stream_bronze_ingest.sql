-- uses: feed_line_validation
SELECT file_id, u.table_name, count(*) - count(reason) AS rows_appended, count(reason) AS rows_rejected,
       coalesce(sum(len(f) - list_count(f)) FILTER (reason IS NULL), 0)::BIGINT AS null_values
FROM uploaded_fields u LEFT JOIN feed_line_validation USING (file_id, line_no)
GROUP BY ALL
