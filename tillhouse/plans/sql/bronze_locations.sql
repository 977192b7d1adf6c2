-- uses: loaded_fields
SELECT * FROM erp_loc_a101
UNION ALL
SELECT f[1], f[2] FROM loaded_fields WHERE table_name = 'erp_loc_a101'
