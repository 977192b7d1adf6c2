-- uses: dq_mapping_audit
SELECT *
FROM (
    SELECT 'erp_cust_az12' AS table_name, 'cid' AS column_name, cid AS old_value,
           regexp_replace(cid, '^NAS', '') AS new_value, count(*) AS row_count
    FROM erp_cust_az12 GROUP BY cid
    UNION ALL
    SELECT 'erp_cust_az12', 'bdate', bdate::TEXT, NULL, count(*)
    FROM erp_cust_az12 WHERE bdate > DATE '2025-01-01' GROUP BY bdate
    UNION ALL
    SELECT 'erp_loc_a101', 'cid', cid, translate(cid, '-', ''), count(*) FROM erp_loc_a101 GROUP BY cid
    UNION ALL
    SELECT if(column_name = 'gen', 'erp_cust_az12', 'erp_loc_a101'), *
    FROM dq_mapping_audit WHERE column_name IN ('gen', 'cntry')
)
WHERE old_value IS DISTINCT FROM new_value
