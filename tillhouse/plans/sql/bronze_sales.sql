-- uses: delivered_sales
SELECT * FROM crm_sales_details
UNION ALL
SELECT * EXCLUDE (file_id, arrival) FROM delivered_sales
