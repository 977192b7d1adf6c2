-- uses: gold_dim_customers
SELECT * EXCLUDE (customer_key) FROM gold_dim_customers
