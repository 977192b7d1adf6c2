-- uses: gold_fact_sales
SELECT coalesce(strftime(shipping_date, '%Y-%m'), 'unknown') AS ship_month, count(*) AS fact_rows,
       coalesce(sum(sales_amount), 0)::BIGINT AS revenue, count(*) - count(product_key) AS without_product,
       count(*) - count(customer_key) AS without_customer
FROM gold_fact_sales
GROUP BY ALL
