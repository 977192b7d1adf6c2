-- Each feed's place in the daily load, and its columns with their type or greatest length.
SELECT *
FROM (VALUES
    (1, 'CRM/cust_info.csv', 'crm_cust_info',
     ['cst_id', 'cst_key', 'cst_firstname', 'cst_lastname', 'cst_marital_status', 'cst_gndr', 'cst_create_date'],
     ['integer', '25', '30', '30', '30', '30', 'date']),
    (2, 'CRM/prd_info.csv', 'crm_prd_info',
     ['prd_id', 'prd_key', 'prd_nm', 'prd_cost', 'prd_line', 'prd_start_dt', 'prd_end_dt'],
     ['integer', '50', '50', 'integer', '50', 'date', 'date']),
    (3, 'CRM/sales_details.csv', 'crm_sales_details',
     ['sls_ord_num', 'sls_prd_key', 'sls_cust_id', 'sls_order_dt', 'sls_ship_dt', 'sls_due_dt',
      'sls_sales', 'sls_quantity', 'sls_price'],
     ['25', '25', 'integer', 'integer', 'integer', 'integer', 'integer', 'integer', 'integer']),
    (4, 'ERP/PX_CAT_G1V2.csv', 'erp_cat_g1v2', ['id', 'cat', 'subcat', 'maintenance'], ['50', '50', '50', '50']),
    (5, 'ERP/CUST_AZ12.csv', 'erp_cust_az12', ['cid', 'bdate', 'gen'], ['50', 'date', '20']),
    (6, 'ERP/LOC_A101.csv', 'erp_loc_a101', ['cid', 'cntry'], ['50', '20'])
) layouts (feed_order, file_path, table_name, names, kinds)
