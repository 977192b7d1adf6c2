-- uses: raw_codes
SELECT column_name, raw_value, coalesce(CASE column_name
           WHEN 'cst_marital_status' THEN MAP {'S': 'Single', 'M': 'Married'}[upper(code)]
           WHEN 'cst_gndr' THEN MAP {'F': 'Female', 'M': 'Male'}[upper(code)]
           WHEN 'prd_line' THEN MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other Sales', 'T': 'Touring'}[upper(code)]
           WHEN 'gen' THEN MAP {'F': 'Female', 'FEMALE': 'Female', 'M': 'Male', 'MALE': 'Male'}[upper(code)]
           ELSE coalesce(MAP {'DE': 'Germany', 'US': 'United States', 'USA': 'United States'}[code], nullif(code, ''))
       END, 'n/a') AS mapped_value, row_count
FROM (SELECT *, trim(raw_value, ' ') AS code FROM raw_codes)
