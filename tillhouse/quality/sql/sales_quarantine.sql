-- uses: silver_sales, silver_products
SELECT *
FROM (
    SELECT *, concat_ws(',',
        if(sls_ord_num IS NULL, 'order_number', NULL),
        if(sls_order_dt IS NULL, 'order_date', NULL),
        if(sls_ship_dt < sls_order_dt OR sls_due_dt < sls_order_dt, 'date_sequence', NULL),
        if(sls_quantity > 0 AND sls_price > 0 AND sls_sales = sls_quantity::HUGEINT * sls_price, NULL, 'measures'),
        if(sls_prd_key IN (SELECT prd_key FROM silver_products), NULL, 'product'),
        if(sls_cust_id IN (SELECT cst_id FROM crm_cust_info), NULL, 'customer')) AS reasons
    FROM silver_sales
)
WHERE reasons <> ''
