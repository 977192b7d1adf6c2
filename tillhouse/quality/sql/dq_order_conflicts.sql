-- uses: sales_before_and_after
SELECT sls_ord_num, count(*) AS line_count, count(*) - count(DISTINCT raw) AS repeated_lines,
       count(DISTINCT sls_cust_id) AS customers, count(DISTINCT sls_order_dt) AS order_dates,
       count(*) FILTER (sls_ship_dt < sls_order_dt OR sls_due_dt < sls_order_dt) AS early_lines
FROM sales_before_and_after
WHERE sls_ord_num IS NOT NULL
GROUP BY sls_ord_num
HAVING repeated_lines + early_lines > 0 OR customers > 1 OR order_dates > 1
