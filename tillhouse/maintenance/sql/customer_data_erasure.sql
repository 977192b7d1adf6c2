-- uses: records_after_erasure, demographics_after_erasure, locations_after_erasure
-- let rebuilt = gold_dim_customers(
--     crm_cust_info=records_after_erasure, erp_cust_az12=demographics_after_erasure,
--     erp_loc_a101=locations_after_erasure)
SELECT *, customer_id IN (FROM lapsed_customers) AS erased FROM rebuilt
