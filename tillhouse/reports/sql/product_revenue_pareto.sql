-- uses: silver_sales
SELECT sls_prd_key, revenue, row_number() OVER best AS sales_rank,
       sum(revenue) OVER best / sum(revenue) OVER () AS cumulative_share,
       CASE WHEN 100 * (sum(revenue) OVER best - revenue) < 80 * sum(revenue) OVER () THEN 'A'
            WHEN 100 * (sum(revenue) OVER best - revenue) < 95 * sum(revenue) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM (SELECT sls_prd_key, sum(sls_sales)::BIGINT AS revenue FROM silver_sales GROUP BY ALL)
WHERE revenue > 0 AND sls_prd_key IS NOT NULL
WINDOW best AS (ORDER BY revenue DESC, sls_prd_key)
