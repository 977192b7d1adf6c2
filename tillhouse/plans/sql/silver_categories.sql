SELECT * FROM erp_cat_g1v2
