-- Every bronze row as the lists of its values and of their types.
SELECT 'crm_cust_info' AS table_name, [UNPACK(COLUMNS(*)::TEXT)] AS cells, [UNPACK(typeof(COLUMNS(*)))] AS types
FROM crm_cust_info
UNION ALL SELECT 'crm_prd_info', [UNPACK(COLUMNS(*)::TEXT)], [UNPACK(typeof(COLUMNS(*)))] FROM crm_prd_info
UNION ALL SELECT 'crm_sales_details', [UNPACK(COLUMNS(*)::TEXT)], [UNPACK(typeof(COLUMNS(*)))] FROM crm_sales_details
UNION ALL SELECT 'erp_cat_g1v2', [UNPACK(COLUMNS(*)::TEXT)], [UNPACK(typeof(COLUMNS(*)))] FROM erp_cat_g1v2
UNION ALL SELECT 'erp_cust_az12', [UNPACK(COLUMNS(*)::TEXT)], [UNPACK(typeof(COLUMNS(*)))] FROM erp_cust_az12
UNION ALL SELECT 'erp_loc_a101', [UNPACK(COLUMNS(*)::TEXT)], [UNPACK(typeof(COLUMNS(*)))] FROM erp_loc_a101
