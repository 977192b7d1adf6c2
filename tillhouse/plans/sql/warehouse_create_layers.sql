-- uses: feed_layouts, starting_rows
WITH declared AS (
    SELECT table_name, column_name, column_position,
           CASE kind WHEN 'integer' THEN 'bigint' WHEN 'date' THEN 'date' ELSE 'string' END AS data_type
    FROM (
        SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS column_position,
               unnest(kinds) AS kind
        FROM feed_layouts
    )
)
SELECT 'bronze' AS layer, declared.*, starting_rows AS table_rows FROM declared JOIN starting_rows USING (table_name)
UNION ALL
SELECT 'silver', table_name, column_name, column_position + (table_name = 'crm_prd_info' AND column_position > 1)::INT,
       if(column_name LIKE 'sls%dt', 'date', data_type), 0
FROM declared
UNION ALL
SELECT 'silver', 'crm_prd_info', 'cat_id', 2, 'string', 0
