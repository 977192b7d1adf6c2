-- Every raw value of the coded columns, with the number of its rows.
SELECT *, count(*) AS row_count
FROM (
    SELECT 'cst_gndr' AS column_name, cst_gndr AS raw_value FROM crm_cust_info
    UNION ALL SELECT 'cst_marital_status', cst_marital_status FROM crm_cust_info
    UNION ALL SELECT 'prd_line', prd_line FROM crm_prd_info
    UNION ALL SELECT 'gen', gen FROM erp_cust_az12
    UNION ALL SELECT 'cntry', cntry FROM erp_loc_a101
)
GROUP BY ALL
