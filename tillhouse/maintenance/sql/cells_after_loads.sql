-- Every row of all three layers once some uploads are loaded.
-- uses: taken_uploads
-- let all_customers = bronze_customers(loaded_uploads=taken_uploads)
-- let all_products = bronze_products(loaded_uploads=taken_uploads)
-- let all_sales = bronze_sales(loaded_uploads=taken_uploads)
-- let all_categories = bronze_categories(loaded_uploads=taken_uploads)
-- let all_demographics = bronze_demographics(loaded_uploads=taken_uploads)
-- let all_locations = bronze_locations(loaded_uploads=taken_uploads)
-- let all_cells = layer_cells(
--     crm_cust_info=all_customers, crm_prd_info=all_products, crm_sales_details=all_sales,
--     erp_cat_g1v2=all_categories, erp_cust_az12=all_demographics, erp_loc_a101=all_locations)
SELECT * FROM all_cells
