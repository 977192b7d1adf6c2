-- uses: sales_with_bad_dates
-- let cleaned = silver_sales(crm_sales_details=sales_with_bad_dates)
SELECT if(count(bad_value) > 0, 'refused', 'replaced') AS status, count(bad_value) AS offending_lines,
       min(bad_value) AS lowest_bad_value, count(*) - count(bad_value) AS published_rows,
       coalesce(sum(sls_sales) FILTER (bad_value IS NULL), 0)::BIGINT AS published_amount
FROM cleaned
