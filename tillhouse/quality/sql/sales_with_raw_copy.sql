-- The raw order lines, each with a copy of itself that cleaning leaves alone.
SELECT *, line AS raw FROM crm_sales_details line
