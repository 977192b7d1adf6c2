-- uses: sales_with_dimensions
-- A line of an unknown product has no number in the fact, so those lines come from silver.
WITH lines AS (
    SELECT category, product_number, order_date, sales_amount, quantity
    FROM sales_with_dimensions WHERE product_key IS NOT NULL
    UNION ALL
    SELECT NULL, sls_prd_key, sls_order_dt, sls_sales, sls_quantity
    FROM silver_sales ANTI JOIN gold_dim_products ON product_number = sls_prd_key
    LEFT JOIN gold_dim_customers ON customer_id = sls_cust_id
), sold AS (
    SELECT coalesce(category, 'n/a') AS category, coalesce('number ' || product_number, 'none') AS product,
           year(order_date)::INT AS order_year, coalesce(sum(sales_amount), 0) AS revenue,
           sum(sales_amount) FILTER (sales_amount > 0 AND quantity > 0) AS priced,
           sum(quantity) FILTER (sales_amount > 0 AND quantity > 0) AS units, revenue - coalesce(priced, 0) AS unpriced
    FROM lines WHERE order_date IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT category, order_year, coalesce(sum(old.revenue), 0)::BIGINT AS prior_revenue,
       coalesce(sum(new.revenue), 0)::BIGINT AS revenue,
       coalesce(sum(new.priced - new.units * old.priced // old.units), 0)::BIGINT AS price_effect,
       coalesce(sum(new.units * old.priced // old.units - old.priced), 0)::BIGINT AS volume_effect,
       coalesce(sum(new.priced) FILTER (old.priced IS NULL), 0)::BIGINT AS new_products,
       coalesce(-sum(old.priced) FILTER (new.priced IS NULL), 0)::BIGINT AS dropped_products,
       (coalesce(sum(new.unpriced), 0) - coalesce(sum(old.unpriced), 0))::BIGINT AS returns_effect
FROM sold new
FULL JOIN (SELECT * REPLACE (order_year + 1 AS order_year) FROM sold) old USING (category, product, order_year)
WHERE order_year IN (SELECT order_year FROM sold)
GROUP BY ALL
