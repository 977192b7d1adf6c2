-- uses: loaded_fields
SELECT * FROM erp_cat_g1v2
UNION ALL
SELECT f[1], f[2], f[3], f[4] FROM loaded_fields WHERE table_name = 'erp_cat_g1v2'
