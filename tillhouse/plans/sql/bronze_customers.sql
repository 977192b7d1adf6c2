-- uses: delivered_customers
SELECT * FROM crm_cust_info
UNION ALL
SELECT * EXCLUDE (file_id, arrival, line_no) FROM delivered_customers
