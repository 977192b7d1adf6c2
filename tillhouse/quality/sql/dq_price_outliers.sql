-- uses: silver_sales
SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_price,
       quantile_disc(sls_price, 0.5) OVER (PARTITION BY sls_prd_key) AS usual_price
FROM silver_sales
WHERE sls_prd_key IS NOT NULL AND sls_price > 0
QUALIFY greatest(sls_price, usual_price) > 3 * least(sls_price, usual_price)::HUGEINT
