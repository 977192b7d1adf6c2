-- uses: rule_failures, silver_customers, silver_products, silver_sales, silver_demographics, silver_locations
-- let silver_failures = rule_failures(
--     crm_cust_info=silver_customers, crm_prd_info=silver_products, crm_sales_details=silver_sales,
--     erp_cust_az12=silver_demographics, erp_loc_a101=silver_locations)
SELECT table_name, rule, b.row_count AS bronze_rows, b.failures AS bronze_failures,
       s.row_count AS silver_rows, s.failures AS silver_failures
FROM rule_failures b JOIN silver_failures s USING (table_name, rule)
