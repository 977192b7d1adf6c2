-- uses: lines_by_reload_outcome
-- let cleaned = silver_sales(crm_sales_details=lines_by_reload_outcome)
SELECT sls_order_dt AS order_date, count(*) FILTER (outcome = 'reloaded') AS reloaded_lines,
       count(*) FILTER (outcome = 'missing') AS missing_lines, count(*) FILTER (outcome = 'surplus') AS surplus_lines,
       coalesce(sum(sls_sales) FILTER (outcome = 'missing'), 0)::BIGINT AS missing_revenue,
       coalesce(sum(sls_sales) FILTER (outcome = 'surplus'), 0)::BIGINT AS surplus_revenue
FROM cleaned
WHERE year(sls_order_dt) = 2024
GROUP BY ALL
HAVING missing_lines + surplus_lines > 0
