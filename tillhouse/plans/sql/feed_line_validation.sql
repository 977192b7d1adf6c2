-- uses: uploaded_fields
SELECT file_id, line_no, table_name, line_text, 'field_count' AS reason, NULL::VARCHAR AS column_name
FROM uploaded_fields
WHERE len(f) <> len(names)
UNION ALL
SELECT file_id, line_no, table_name, line_text, arg_min(reason, place), arg_min(names[place], place)
FROM (
    SELECT *, CASE kinds[place]
        WHEN 'integer' THEN if(NOT regexp_full_match(f[place], '-?[0-9]{1,18}'), 'bad_integer', NULL)
        WHEN 'date' THEN if(
            NOT regexp_full_match(f[place], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            OR f[place] < '0001' OR try_cast(f[place] AS DATE) IS NULL, 'bad_date', NULL)
        ELSE if(length(f[place]) > try_cast(kinds[place] AS INT), 'too_long', NULL)
    END AS reason
    FROM (SELECT *, generate_subscripts(f, 1) AS place FROM uploaded_fields WHERE len(f) = len(names))
    WHERE f[place] IS NOT NULL
)
WHERE reason IS NOT NULL
GROUP BY ALL
