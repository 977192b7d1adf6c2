-- uses: sales_with_dimensions
SELECT country, order_month, len(days) AS line_count, list_avg(days) AS mean_days,
       days[(len(days) + 1) // 2] AS median_days, days[(9 * len(days) + 9) // 10] AS p90_days, after_due
FROM (
    SELECT coalesce(country, 'n/a') AS country, date_trunc('month', order_date)::DATE AS order_month,
           list_sort(list((shipping_date - order_date)::INT)) AS days,
           count(*) FILTER (shipping_date > due_date) AS after_due
    FROM sales_with_dimensions WHERE shipping_date >= order_date GROUP BY ALL
)
