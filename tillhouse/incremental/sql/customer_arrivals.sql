-- Each id's newest starting record and all delivered ones, with their upload and its place in line.
-- uses: delivered_customers
SELECT *, NULL::BIGINT AS file_id, 0 AS arrival, 0 AS line_no
FROM crm_cust_info
QUALIFY row_number() OVER (
    PARTITION BY cst_id
    ORDER BY cst_create_date DESC NULLS FIRST, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr) = 1
UNION ALL
SELECT * FROM delivered_customers
