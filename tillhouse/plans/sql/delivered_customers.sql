-- The typed customer records of the loaded uploads.
-- uses: loaded_fields
SELECT try_cast(f[1] AS BIGINT) AS cst_id, f[2] AS cst_key, f[3] AS cst_firstname, f[4] AS cst_lastname,
       f[5] AS cst_marital_status, f[6] AS cst_gndr, try_cast(f[7] AS DATE) AS cst_create_date,
       file_id, arrival, line_no
FROM loaded_fields
WHERE table_name = 'crm_cust_info'
