-- uses: sales_with_dimensions
WITH monthly AS (
    SELECT coalesce(category, 'n/a') AS category, date_trunc('month', order_date)::DATE AS order_month,
           coalesce(sum(sales_amount), 0)::BIGINT AS revenue
    FROM sales_with_dimensions WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT m.*, p.revenue AS prior_revenue, if(p.revenue > 0, (m.revenue - p.revenue) / p.revenue, NULL) AS growth,
       if(sum(m.revenue) OVER month > 0, m.revenue / sum(m.revenue) OVER month, NULL) AS month_share
FROM monthly m LEFT JOIN monthly p ON p.category = m.category AND p.order_month + INTERVAL 1 YEAR = m.order_month
WINDOW month AS (PARTITION BY m.order_month)
