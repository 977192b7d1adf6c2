-- uses: silver_sales, silver_products
SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_sales, sls_quantity, prd_id, prd_start_dt AS version_start,
       prd_cost AS unit_cost, try_cast(sls_sales - sls_quantity::HUGEINT * prd_cost AS BIGINT) AS margin
FROM (SELECT *, row_number() OVER () AS line FROM silver_sales)
LEFT JOIN silver_products ON prd_key = sls_prd_key AND prd_start_dt <= sls_order_dt
QUALIFY row_number() OVER (PARTITION BY line ORDER BY prd_start_dt DESC, prd_id DESC NULLS LAST, prd_cost DESC) = 1
