-- uses: silver_sales, gold_dim_products, gold_dim_customers
SELECT *
FROM (
    SELECT sls_ord_num, product_key, customer_key, silver_sales.* EXCLUDE (sls_ord_num, sls_prd_key, sls_cust_id)
    FROM silver_sales
    LEFT JOIN gold_dim_products ON product_number = sls_prd_key
    LEFT JOIN gold_dim_customers ON customer_id = sls_cust_id
) keyed (order_number, product_key, customer_key, order_date, shipping_date, due_date, sales_amount, quantity, price)
