-- uses: silver_customers
WITH both_ways AS (
    SELECT 'erp_cust_az12' AS table_name, r.cid AS raw_cid, regexp_replace(r.cid, '^NAS', '') AS cid,
           r.bdate AS raw_bdate, if(r.bdate <= DATE '2025-01-01', r.bdate, NULL) AS bdate, r.gen AS raw_gen,
           CASE WHEN upper(trim(r.gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
                WHEN upper(trim(r.gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen
    FROM erp_cust_az12 r
    UNION ALL BY NAME
    SELECT 'erp_loc_a101' AS table_name, r.cid AS raw_cid, translate(r.cid, '-', '') AS cid, r.cntry AS raw_cntry,
           CASE WHEN trim(r.cntry, ' ') = 'DE' THEN 'Germany'
                WHEN trim(r.cntry, ' ') IN ('US', 'USA') THEN 'United States'
                ELSE coalesce(nullif(trim(r.cntry, ' '), ''), 'n/a') END AS cntry
    FROM erp_loc_a101 r
)
SELECT *, (raw_cid, raw_bdate, raw_gen, raw_cntry) IS DISTINCT FROM (cid, bdate, gen, cntry) AS changed,
       (SELECT count(*) FROM silver_customers WHERE cst_key = cid) AS customer_count,
       (SELECT min(cst_id) FROM silver_customers WHERE cst_key = cid) AS customer_id
FROM both_ways
