-- The price elasticity of each category, which the job must meet up to rounding.
-- uses: sales_with_dimensions
WITH centred AS (
    SELECT coalesce(category, 'n/a') AS category, product_key, year(order_date) AS order_year,
           min(price) OVER own < max(price) OVER own AS varied,
           ln(price) - avg(ln(price)) OVER own AS x, ln(quantity) - avg(ln(quantity)) OVER own AS y
    FROM sales_with_dimensions
    WHERE product_key IS NOT NULL AND order_date IS NOT NULL AND quantity > 0 AND price > 0
    WINDOW own AS (PARTITION BY product_key, year(order_date))
), slopes AS (
    SELECT category, if(bool_or(varied), sum(x * y) / sum(x * x), NULL) AS elasticity FROM centred GROUP BY category
)
SELECT category, count(*) AS line_count, count(DISTINCT (product_key, order_year)) AS group_count,
       count(*) FILTER (varied) AS varied_lines, elasticity,
       if(line_count - group_count > 1,
          sqrt(sum((y - elasticity * x) ** 2) / ((line_count - group_count - 1) * sum(x * x))), NULL) AS standard_error
FROM centred JOIN slopes USING (category)
GROUP BY category, elasticity
