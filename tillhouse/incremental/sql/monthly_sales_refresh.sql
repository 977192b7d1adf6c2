-- uses: sales_arrivals
-- let cleaned = silver_sales(crm_sales_details=sales_arrivals)
SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, sls_prd_key, count(*) AS line_count,
       coalesce(sum(sls_quantity), 0)::BIGINT AS units, coalesce(sum(sls_sales), 0)::BIGINT AS revenue,
       max(arrival) > 0 AS refreshed
FROM cleaned
WHERE sls_order_dt IS NOT NULL
GROUP BY ALL
