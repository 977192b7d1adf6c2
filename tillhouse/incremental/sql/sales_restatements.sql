-- uses: sales_arrivals
-- let cleaned = silver_sales(crm_sales_details=sales_arrivals)
WITH mentions AS (
    SELECT DISTINCT sls_ord_num AS ord, sls_prd_key AS prd, arrival AS delivery FROM cleaned
), lives AS (
    SELECT coalesce(strftime(sls_order_dt, '%Y-%m'), 'unknown') AS order_month, arrival AS enters,
           EXISTS (FROM mentions WHERE ord = sls_ord_num AND prd = sls_prd_key AND delivery < arrival) AS restated,
           (SELECT min(delivery) FROM mentions WHERE ord = sls_ord_num AND prd = sls_prd_key AND delivery > arrival)
               AS leaves,
           coalesce(sls_sales, 0) AS amount
    FROM cleaned
)
SELECT file_id, order_month,
       count(*) FILTER (enters = arrival AND NOT restated) AS new_lines,
       count(*) FILTER (enters = arrival AND restated) AS restated_lines,
       count(*) FILTER (leaves = arrival) AS displaced_lines,
       sum(if(enters = arrival AND NOT restated, amount, 0))::BIGINT AS new_revenue,
       sum(if(enters = arrival AND restated, amount, 0))::BIGINT AS restated_revenue,
       sum(if(leaves = arrival, amount, 0))::BIGINT AS displaced_revenue,
       sum(if(enters < arrival, amount, 0))::BIGINT AS revenue_before,
       sum(if(leaves = arrival, 0, amount))::BIGINT AS revenue_after
FROM (SELECT DISTINCT file_id, arrival FROM cleaned WHERE arrival > 0)
JOIN lives ON arrival BETWEEN enters AND coalesce(leaves, arrival)
GROUP BY ALL
HAVING new_lines + restated_lines + displaced_lines > 0
