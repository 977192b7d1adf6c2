-- The typed order lines of the loaded uploads.
-- uses: loaded_fields
SELECT f[1] AS sls_ord_num, f[2] AS sls_prd_key, n[3] AS sls_cust_id, n[4] AS sls_order_dt, n[5] AS sls_ship_dt,
       n[6] AS sls_due_dt, n[7] AS sls_sales, n[8] AS sls_quantity, n[9] AS sls_price, file_id, arrival
FROM (SELECT *, [try_cast(field AS BIGINT) FOR field IN f] AS n FROM loaded_fields)
WHERE table_name = 'crm_sales_details'
