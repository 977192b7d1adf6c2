-- uses: customer_identity_clusters, gold_dim_customers, silver_sales
WITH people AS (
    SELECT master_id, cluster_size AS account_count,
           any_value(if(COLUMNS('number|name|country|status|gender|birth')::TEXT IN ('', 'n/a'), NULL,
                        COLUMNS('number|name|country|status|gender|birth'))
                     ORDER BY create_date DESC NULLS FIRST, customer_key)
    FROM customer_identity_clusters JOIN gold_dim_customers ON customer_id = cst_id
    GROUP BY master_id, cluster_size
), bought AS (
    SELECT master_id, count(DISTINCT sls_ord_num) AS order_count, coalesce(sum(sls_sales), 0)::BIGINT AS revenue
    FROM customer_identity_clusters LEFT JOIN silver_sales ON sls_cust_id = cst_id
    GROUP BY master_id
)
SELECT * FROM people JOIN bought USING (master_id)
