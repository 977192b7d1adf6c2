-- uses: sales_arrivals
-- let cleaned = silver_sales(crm_sales_details=sales_arrivals)
SELECT * EXCLUDE (file_id, arrival), file_id AS source_file_id
FROM cleaned
QUALIFY sls_ord_num IS NULL OR sls_prd_key IS NULL
    OR arrival = max(arrival) OVER (PARTITION BY sls_ord_num, sls_prd_key)
