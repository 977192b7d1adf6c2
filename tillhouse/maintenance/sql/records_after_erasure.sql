-- uses: lapsed_customers
SELECT * FROM crm_cust_info ANTI JOIN lapsed_customers USING (cst_id)
UNION ALL BY NAME
SELECT cst_id, cst_key, cst_create_date FROM crm_cust_info SEMI JOIN lapsed_customers USING (cst_id)
