-- The customer ids without a record or an order since the cutoff.
-- uses: silver_sales
SELECT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL
EXCEPT SELECT cst_id FROM crm_cust_info WHERE cst_create_date >= DATE '2022-01-01'
EXCEPT SELECT sls_cust_id FROM silver_sales WHERE sls_order_dt >= DATE '2022-01-01'
