-- uses: gold_fact_sales
SELECT *, rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS category_rank
FROM (
    SELECT product_key, product_number, product_name, category, coalesce(sum(sales_amount), 0)::BIGINT AS revenue,
           coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(sales_amount - quantity * cost), 0)::BIGINT AS margin
    FROM gold_dim_products LEFT JOIN gold_fact_sales USING (product_key) GROUP BY ALL
)
