-- uses: starting_rows, silver_cells
SELECT table_name, starting_rows AS bronze_rows, count(cells) AS silver_rows,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_values,
       coalesce(sum(len([cell FOR cell IN cells IF cell = 'n/a'])), 0)::BIGINT AS unknown_values
FROM starting_rows LEFT JOIN silver_cells USING (table_name)
GROUP BY ALL
