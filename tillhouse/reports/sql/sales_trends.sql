-- uses: gold_fact_sales
SELECT *, revenue - lag(revenue) OVER months AS revenue_change, (sum(revenue) OVER months)::BIGINT AS running_revenue
FROM (
    SELECT date_trunc('month', order_date)::DATE AS order_month, coalesce(sum(sales_amount), 0)::BIGINT AS revenue,
           count(DISTINCT order_number) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS units
    FROM gold_fact_sales WHERE order_date IS NOT NULL GROUP BY ALL
)
WINDOW months AS (ORDER BY order_month)
