-- Every silver row as the lists of its values and of their types.
-- uses: silver_customers, silver_products, silver_sales, silver_categories, silver_demographics, silver_locations
-- let cleaned_cells = bronze_cells(
--     crm_cust_info=silver_customers, crm_prd_info=silver_products, crm_sales_details=silver_sales,
--     erp_cat_g1v2=silver_categories, erp_cust_az12=silver_demographics, erp_loc_a101=silver_locations)
SELECT * FROM cleaned_cells
