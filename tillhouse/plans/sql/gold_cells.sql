-- Every gold row as the lists of its values and of their types.
-- uses: gold_fact_sales
SELECT 'dim_customers' AS table_name, [UNPACK(COLUMNS(*)::TEXT)] AS cells, [UNPACK(typeof(COLUMNS(*)))] AS types
FROM gold_dim_customers
UNION ALL SELECT 'dim_products', [UNPACK(COLUMNS(*)::TEXT)], [UNPACK(typeof(COLUMNS(*)))] FROM gold_dim_products
UNION ALL SELECT 'fact_sales', [UNPACK(COLUMNS(*)::TEXT)], [UNPACK(typeof(COLUMNS(*)))] FROM gold_fact_sales
