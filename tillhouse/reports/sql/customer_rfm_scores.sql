-- uses: attributable_sales
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT sls_cust_id, (max(max(sls_order_dt)) OVER () - max(sls_order_dt))::INT AS recency_days,
           count(DISTINCT sls_ord_num) AS frequency, coalesce(sum(sls_sales), 0)::BIGINT AS monetary
    FROM attributable_sales GROUP BY sls_cust_id
)
