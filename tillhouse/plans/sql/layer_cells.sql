-- Every row of all three layers as the lists of its values and of their types.
-- uses: bronze_cells, silver_cells, gold_cells
SELECT 'bronze' AS layer, * FROM bronze_cells
UNION ALL SELECT 'silver', * FROM silver_cells
UNION ALL SELECT 'gold', * FROM gold_cells
