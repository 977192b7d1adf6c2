-- uses: dq_orphan_keys, silver_products, silver_customers
WITH targets AS (
    SELECT 'sales_product' AS link, prd_key AS target FROM silver_products
    UNION SELECT 'product_category', id FROM erp_cat_g1v2
    UNION SELECT unnest(['demographics_customer', 'location_customer']), cst_key FROM silver_customers
)
SELECT link, key_value, any_value(target) AS suggested_key, row_count
FROM (SELECT *, upper(regexp_replace(key_value, '[^A-Za-z0-9]', '', 'g')) AS letters FROM dq_orphan_keys)
JOIN (SELECT *, upper(regexp_replace(target, '[^A-Za-z0-9]', '', 'g')) AS letters FROM targets) USING (link, letters)
WHERE letters <> ''
GROUP BY link, key_value, row_count
HAVING count(*) = 1
