-- Every customer record that has an id, cleaned, with its place among that id's records from the newest.
SELECT * REPLACE (
           trim(cst_firstname, ' ') AS cst_firstname,
           trim(cst_lastname, ' ') AS cst_lastname,
           coalesce(MAP {'S': 'Single', 'M': 'Married'}[upper(trim(cst_marital_status, ' '))], 'n/a')
               AS cst_marital_status,
           coalesce(MAP {'F': 'Female', 'M': 'Male'}[upper(trim(cst_gndr, ' '))], 'n/a') AS cst_gndr),
       row_number() OVER (
           PARTITION BY cst_id
           ORDER BY r.cst_create_date DESC NULLS FIRST, r.cst_key, r.cst_firstname, r.cst_lastname,
                    r.cst_marital_status, r.cst_gndr) AS place
FROM crm_cust_info r
WHERE cst_id IS NOT NULL
