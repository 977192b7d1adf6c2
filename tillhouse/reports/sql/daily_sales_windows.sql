-- uses: silver_sales
SELECT *, (sum(revenue) OVER (days RANGE INTERVAL 6 DAY PRECEDING))::BIGINT AS revenue_7d,
       (sum(revenue) OVER (days RANGE INTERVAL 27 DAY PRECEDING))::BIGINT AS revenue_28d,
       (sum(revenue) OVER (PARTITION BY sls_prd_key, year(order_date) ORDER BY order_date))::BIGINT AS revenue_ytd
FROM (
    SELECT sls_prd_key, sls_order_dt AS order_date, coalesce(sum(sls_sales), 0)::BIGINT AS revenue
    FROM silver_sales WHERE sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL GROUP BY ALL
)
WINDOW days AS (PARTITION BY sls_prd_key ORDER BY order_date)
