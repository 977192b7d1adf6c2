-- The cleaned order lines, each with its raw values in the struct raw.
-- uses: sales_with_raw_copy
-- let cleaned_copies = silver_sales(crm_sales_details=sales_with_raw_copy)
SELECT * FROM cleaned_copies
