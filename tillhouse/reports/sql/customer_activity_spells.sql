-- uses: attributable_sales
WITH days AS (
    SELECT sls_cust_id, sls_order_dt AS day, sum(sls_sales) AS amount,
           coalesce(sls_order_dt - lag(sls_order_dt) OVER (PARTITION BY sls_cust_id ORDER BY sls_order_dt) > 90, true)
               AS opens
    FROM attributable_sales GROUP BY sls_cust_id, sls_order_dt
)
SELECT sls_cust_id, spell_no, min(day) AS first_date, max(day) AS last_date, count(*) AS order_days,
       coalesce(sum(amount), 0)::BIGINT AS revenue,
       (min(day) - lag(max(day)) OVER (PARTITION BY sls_cust_id ORDER BY spell_no))::INT AS days_away
FROM (SELECT *, (sum(opens::INT) OVER (PARTITION BY sls_cust_id ORDER BY day))::INT AS spell_no FROM days)
GROUP BY sls_cust_id, spell_no
