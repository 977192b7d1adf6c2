-- The fact with all columns of both dimensions.
-- uses: gold_fact_sales
SELECT * FROM gold_fact_sales
LEFT JOIN gold_dim_products USING (product_key)
LEFT JOIN gold_dim_customers USING (customer_key)
