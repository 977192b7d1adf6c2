-- uses: gold_layouts, gold_cells
SELECT table_name AS view_name, column_name, column_position, data_type, count(cells) AS row_count,
       count(cells) - count(cells[column_position]) AS null_count
FROM (
    SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS column_position,
           unnest(kinds) AS data_type
    FROM gold_layouts
)
LEFT JOIN gold_cells USING (table_name)
GROUP BY ALL
