-- uses: sales_with_dimensions
SELECT country, order_year,
       (row_number() OVER (PARTITION BY country, order_year ORDER BY revenue DESC, product_key))::INT AS sales_rank,
       * EXCLUDE (country, order_year)
FROM (
    SELECT coalesce(country, 'n/a') AS country, year(order_date)::INT AS order_year, product_key, product_number,
           product_name, coalesce(sum(sales_amount), 0)::BIGINT AS revenue, coalesce(sum(quantity), 0)::BIGINT AS units
    FROM sales_with_dimensions WHERE product_key IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
)
QUALIFY sales_rank <= 10
