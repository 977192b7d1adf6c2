-- uses: customer_stable_keys, silver_sales
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_sales, customer_key,
       CASE WHEN sls_cust_id IS NULL THEN 'no_id' WHEN customer_key IS NULL THEN 'waiting' ELSE 'repaired' END AS status
FROM silver_sales LEFT JOIN customer_stable_keys ON customer_id = sls_cust_id
WHERE customer_key IS NULL OR first_file_id IS NOT NULL
