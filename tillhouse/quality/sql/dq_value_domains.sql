-- uses: raw_codes
SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY raw_value) AS sort_position
FROM raw_codes
WHERE column_name <> 'gen'
