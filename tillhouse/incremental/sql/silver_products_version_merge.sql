-- uses: bronze_products
-- let rebuilt = silver_products(crm_prd_info=bronze_products)
SELECT * FROM rebuilt
