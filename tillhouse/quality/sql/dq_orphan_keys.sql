-- uses: silver_customers, silver_products, silver_sales, silver_demographics, silver_locations
SELECT *, count(*) AS row_count
FROM (
    SELECT 'sales_product' AS link, sls_prd_key AS key_value
    FROM silver_sales ANTI JOIN silver_products ON sls_prd_key = prd_key
    UNION ALL
    SELECT 'sales_customer', sls_cust_id::TEXT FROM silver_sales ANTI JOIN silver_customers ON sls_cust_id = cst_id
    UNION ALL
    SELECT 'product_category', cat_id FROM silver_products ANTI JOIN erp_cat_g1v2 ON cat_id = id
    UNION ALL
    SELECT 'customer_demographics', cst_key FROM silver_customers ANTI JOIN silver_demographics ON cst_key = cid
    UNION ALL
    SELECT 'customer_location', cst_key FROM silver_customers ANTI JOIN silver_locations ON cst_key = cid
    UNION ALL
    SELECT 'demographics_customer', cid FROM silver_demographics ANTI JOIN silver_customers ON cst_key = cid
    UNION ALL
    SELECT 'location_customer', cid FROM silver_locations ANTI JOIN silver_customers ON cst_key = cid
)
GROUP BY ALL
