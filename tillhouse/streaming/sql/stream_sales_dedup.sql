SELECT DISTINCT * FROM crm_sales_details
