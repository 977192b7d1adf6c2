SELECT column_name, raw_value, trim(raw_value, ' ') AS trimmed_value, count(*) AS row_count
FROM (
    SELECT unnest(['cst_firstname', 'cst_lastname', 'cst_gndr']) AS column_name,
           unnest([cst_firstname, cst_lastname, cst_gndr]) AS raw_value
    FROM crm_cust_info
    UNION ALL SELECT 'prd_nm', prd_nm FROM crm_prd_info
)
WHERE raw_value LIKE ' %' OR raw_value LIKE '% '
GROUP BY ALL
