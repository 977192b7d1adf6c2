SELECT sls_ord_num, sls_prd_key, column_name, nullif(value, 0) AS date_value
FROM crm_sales_details UNPIVOT (value FOR column_name IN (sls_order_dt, sls_ship_dt, sls_due_dt))
WHERE value NOT BETWEEN 19000101 AND 20500101
