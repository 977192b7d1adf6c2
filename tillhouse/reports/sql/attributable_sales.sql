-- The cleaned order lines that name a buyer and a day.
-- uses: silver_sales
SELECT * FROM silver_sales WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
