-- uses: sales_with_dimensions
SELECT grouping(order_year, country, category)::INT AS rolled_up, order_year, country, category,
       count(*) AS line_count, coalesce(sum(sales_amount), 0)::BIGINT AS revenue,
       coalesce(sum(quantity), 0)::BIGINT AS units, count(DISTINCT order_number) AS order_count
FROM (SELECT *, year(order_date)::INT AS order_year FROM sales_with_dimensions)
GROUP BY CUBE (order_year, country, category)
HAVING count(*) > 0
