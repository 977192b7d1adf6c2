-- uses: loaded_fields
SELECT * FROM crm_prd_info
UNION ALL
SELECT try_cast(f[1] AS BIGINT), f[2], f[3], try_cast(f[4] AS BIGINT), f[5],
       try_cast(f[6] AS DATE), try_cast(f[7] AS DATE)
FROM loaded_fields
WHERE table_name = 'crm_prd_info'
