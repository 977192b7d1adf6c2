-- uses: lapsed_numbers
SELECT * FROM erp_loc_a101 ANTI JOIN lapsed_numbers ON translate(cid, '-', '') = cst_key
