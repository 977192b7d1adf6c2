-- All raw order lines, each with the upload that brought it and that upload's place in line.
-- uses: delivered_sales
SELECT *, NULL::BIGINT AS file_id, 0 AS arrival FROM crm_sales_details
UNION ALL
SELECT * FROM delivered_sales
