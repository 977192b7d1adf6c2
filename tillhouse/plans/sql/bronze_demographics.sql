-- uses: loaded_fields
SELECT * FROM erp_cust_az12
UNION ALL
SELECT f[1], try_cast(f[2] AS DATE), f[3] FROM loaded_fields WHERE table_name = 'erp_cust_az12'
