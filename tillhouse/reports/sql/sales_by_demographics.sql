-- uses: sales_with_dimensions
SELECT gender, marital_status,
       if(birthdate <= order_date,
          (strftime(order_date, '%Y%m%d')::INT - strftime(birthdate, '%Y%m%d')::INT) // 100000 * 10, -1) AS age_decade,
       count(DISTINCT customer_id) AS customer_count, count(DISTINCT order_number) AS order_count,
       coalesce(sum(sales_amount), 0)::BIGINT AS revenue
FROM sales_with_dimensions
WHERE customer_key IS NOT NULL
GROUP BY ALL
