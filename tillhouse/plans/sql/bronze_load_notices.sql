-- uses: daily_outcomes
SELECT run_date, if(table_name IS NULL, 'success', 'failure') AS outcome, feeds_loaded, feeds_skipped,
       runs.rows_loaded, table_name AS failed_table, coalesce(bad_lines, 0) AS bad_lines, first_bad_line,
       coalesce('Error during load: ' || first_reason, 'All loads completed successfully.') AS message
FROM (
    SELECT run_date, count(*) FILTER (status = 'loaded') AS feeds_loaded,
           count(*) FILTER (status = 'skipped') AS feeds_skipped, sum(rows_loaded)::BIGINT AS rows_loaded
    FROM daily_outcomes GROUP BY run_date
) runs
LEFT JOIN (SELECT * FROM daily_outcomes WHERE status = 'failed') USING (run_date)
