-- uses: sales_before_and_after
SELECT sls_order_dt AS order_date, count(*) AS line_count, coalesce(sum(sls_sales), 0)::BIGINT AS revenue,
       coalesce(sum(sls_quantity), 0)::BIGINT AS units,
       count(*) FILTER (sls_sales IS DISTINCT FROM raw.sls_sales) AS repaired_lines
FROM sales_before_and_after
GROUP BY ALL
