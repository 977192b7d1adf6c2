-- uses: layer_cells
SELECT entity, key_value, layer, table_name,
       array_to_string([coalesce(cell, '<null>') FOR cell IN cells], '|') AS row_text
FROM (
    SELECT *, if(layer = 'bronze' AND table_name = 'crm_prd_info', cells[2][7:], cells[place]) AS key_value
    FROM layer_cells
    JOIN (
        VALUES ('customer', 'crm_cust_info', 1), ('customer', 'crm_sales_details', 3), ('customer', 'dim_customers', 2),
               ('product', 'crm_prd_info', 3), ('product', 'crm_sales_details', 2), ('product', 'dim_products', 3)
    ) key_columns (entity, table_name, place) USING (table_name)
)
WHERE if(entity = 'customer', key_value IN ('40025', '40223', '39999'), key_value IN ('HM-Q1018-17', 'LB-Z1026'))
