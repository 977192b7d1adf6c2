-- uses: silver_products, silver_categories
SELECT row_number() OVER (
           ORDER BY start_date, product_number, product_id, product_name, category_id, category, subcategory,
                    maintenance, cost, product_line) AS product_key, *
FROM (
    SELECT prd_id, prd_key, prd_nm, cat_id, cat, subcat, maintenance, prd_cost, prd_line, prd_start_dt
    FROM silver_products LEFT JOIN silver_categories ON id = cat_id
    WHERE prd_end_dt IS NULL
) combined (product_id, product_number, product_name, category_id, category, subcategory, maintenance, cost,
            product_line, start_date)
