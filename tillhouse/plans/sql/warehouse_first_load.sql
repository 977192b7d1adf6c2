-- uses: feed_layouts, gold_layouts
-- let csv_customers = without_empty_text(exported=crm_cust_info)
-- let csv_products = without_empty_text(exported=crm_prd_info)
-- let csv_sales = without_empty_text(exported=crm_sales_details)
-- let csv_categories = without_empty_text(exported=erp_cat_g1v2)
-- let csv_demographics = without_empty_text(exported=erp_cust_az12)
-- let csv_locations = without_empty_text(exported=erp_loc_a101)
-- let loaded_cells = layer_cells(
--     crm_cust_info=csv_customers, crm_prd_info=csv_products, crm_sales_details=csv_sales,
--     erp_cat_g1v2=csv_categories, erp_cust_az12=csv_demographics, erp_loc_a101=csv_locations)
SELECT layer, table_name, count(cells) AS row_count,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_values,
       coalesce(sum(list_sum([length(cell) FOR cell, place IN cells IF types[place] = 'VARCHAR'])), 0)::BIGINT
           AS text_chars
FROM (
    SELECT unnest(['bronze', 'silver']) AS layer, table_name FROM feed_layouts
    UNION ALL
    SELECT 'gold', table_name FROM gold_layouts
)
LEFT JOIN loaded_cells USING (layer, table_name)
GROUP BY ALL
