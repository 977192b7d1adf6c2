-- uses: uploaded_fields, feed_line_validation, bronze_cells
SELECT file_id, table_name, column_name, row_count, null_share, usual_share,
       coalesce(abs(null_share - usual_share) > greatest(0.05, 2 / sqrt(row_count)), false) AS drifted
FROM (
    SELECT file_id, table_name, place, names[place] AS column_name, count(*) AS row_count,
           count(*) FILTER (f[place] IS NULL) / count(*) AS null_share
    FROM (
        SELECT *, generate_subscripts(f, 1) AS place
        FROM uploaded_fields ANTI JOIN feed_line_validation USING (file_id, line_no)
    )
    GROUP BY ALL
)
LEFT JOIN (
    SELECT table_name, place, count(*) FILTER (cell IS NULL) / count(*) AS usual_share
    FROM (SELECT table_name, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM bronze_cells)
    GROUP BY ALL
) USING (table_name, place)
