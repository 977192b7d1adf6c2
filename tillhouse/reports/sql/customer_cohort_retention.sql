-- uses: attributable_sales
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT sls_cust_id, date_trunc('month', min(sls_order_dt))::DATE AS cohort_month
          FROM attributable_sales GROUP BY ALL)
)
SELECT cohort_month, date_diff('month', cohort_month, sls_order_dt)::INT AS months_since,
       count(DISTINCT sls_cust_id) AS active_customers, cohort_size,
       count(DISTINCT sls_cust_id) / cohort_size AS retention, coalesce(sum(sls_sales), 0)::BIGINT AS revenue
FROM attributable_sales JOIN cohorts USING (sls_cust_id)
GROUP BY cohort_month, months_since, cohort_size
