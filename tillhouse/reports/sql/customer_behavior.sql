-- uses: gold_fact_sales
SELECT customer_key, customer_id, country, count(DISTINCT order_number) AS order_count,
       count(DISTINCT product_key) AS product_count, coalesce(sum(sales_amount), 0)::BIGINT AS revenue,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM gold_dim_customers LEFT JOIN gold_fact_sales USING (customer_key)
GROUP BY ALL
