SELECT *, count(*) AS row_count
FROM (
    SELECT 'crm_cust_info' AS table_name, 'cst_id' AS column_name, cst_id::TEXT AS key_value FROM crm_cust_info
    UNION ALL SELECT 'crm_prd_info', 'prd_id', prd_id::TEXT FROM crm_prd_info
    UNION ALL SELECT 'crm_prd_info', 'prd_key', prd_key FROM crm_prd_info
)
GROUP BY ALL
HAVING count(key_value) <> 1
