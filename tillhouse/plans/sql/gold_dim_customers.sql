-- uses: silver_customers, silver_demographics, silver_locations
SELECT row_number() OVER (ORDER BY customer_id, country, gender, birthdate) AS customer_key, *
FROM (
    SELECT cst_id, cst_key, cst_firstname, cst_lastname, cntry, cst_marital_status,
           if(cst_gndr = 'n/a', ifnull(gen, 'n/a'), cst_gndr), bdate, cst_create_date
    FROM silver_customers
    LEFT JOIN silver_demographics ON silver_demographics.cid = cst_key
    LEFT JOIN silver_locations ON silver_locations.cid = cst_key
) combined (customer_id, customer_number, first_name, last_name, country, marital_status, gender, birthdate,
            create_date)
