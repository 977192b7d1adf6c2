-- The customer numbers that only lapsed ids use.
-- uses: lapsed_customers
SELECT cst_key FROM crm_cust_info SEMI JOIN lapsed_customers USING (cst_id)
EXCEPT SELECT cst_key FROM crm_cust_info ANTI JOIN lapsed_customers USING (cst_id)
