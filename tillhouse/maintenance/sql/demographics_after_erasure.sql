-- uses: lapsed_numbers
SELECT * FROM erp_cust_az12 ANTI JOIN lapsed_numbers ON regexp_replace(cid, '^NAS', '') = cst_key
