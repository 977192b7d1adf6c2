-- uses: silver_sales, gold_dim_customers, gold_dim_products
SELECT dimension, natural_key, dimension_rows, count(line) AS sales_lines,
       count(line) * (dimension_rows - 1) AS extra_rows,
       (coalesce(sum(sls_sales), 0) * (dimension_rows - 1))::BIGINT AS extra_revenue
FROM (
    SELECT 'customer' AS dimension, customer_id::TEXT AS natural_key, count(customer_id) AS dimension_rows
    FROM gold_dim_customers GROUP BY ALL
    UNION ALL
    SELECT 'product', product_number, count(product_number) FROM gold_dim_products GROUP BY ALL
)
LEFT JOIN (
    SELECT unnest(['customer', 'product']) AS dimension, unnest([sls_cust_id::TEXT, sls_prd_key]) AS natural_key,
           sls_sales, true AS line
    FROM silver_sales
) USING (dimension, natural_key)
WHERE dimension_rows > 1
GROUP BY dimension, natural_key, dimension_rows
