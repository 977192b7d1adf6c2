-- The reloaded order lines, those that the nightly loads missed, and those that they had in surplus.
SELECT *, 'reloaded' AS outcome FROM crm_sales_details
UNION ALL SELECT *, 'missing' FROM (FROM crm_sales_details EXCEPT ALL FROM nightly_sales)
UNION ALL SELECT *, 'surplus' FROM (FROM nightly_sales EXCEPT ALL FROM crm_sales_details)
