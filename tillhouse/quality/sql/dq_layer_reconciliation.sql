-- uses: sales_before_and_after, gold_fact_sales
SELECT *
FROM (
    SELECT coalesce(strftime(sls_order_dt, '%Y-%m'), 'unknown') AS order_month, count(*) AS line_count,
           coalesce(sum(raw.sls_sales), 0)::BIGINT AS bronze_amount,
           coalesce(sum(sls_sales), 0)::BIGINT AS silver_amount,
           count(*) FILTER (raw.sls_sales IS DISTINCT FROM sls_sales) AS amounts_changed,
           count(*) FILTER (raw.sls_price IS DISTINCT FROM sls_price) AS prices_changed,
           count(*) FILTER ((sls_quantity > 0 AND sls_price > 0 AND sls_sales = sls_quantity::HUGEINT * sls_price)
                            IS NOT TRUE) AS still_inconsistent
    FROM sales_before_and_after GROUP BY ALL
)
JOIN (
    SELECT coalesce(strftime(order_date, '%Y-%m'), 'unknown') AS order_month, count(*) AS gold_rows,
           coalesce(sum(sales_amount), 0)::BIGINT AS gold_amount
    FROM gold_fact_sales GROUP BY ALL
) USING (order_month)
