-- Every raw customer record with its place among that id's records from the newest.
SELECT *, row_number() OVER (
    PARTITION BY cst_id
    ORDER BY cst_create_date DESC NULLS FIRST, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr
) AS flag_last
FROM crm_cust_info
