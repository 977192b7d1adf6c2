-- uses: ranked_customer_records
SELECT * FROM ranked_customer_records QUALIFY count(cst_id) OVER (PARTITION BY cst_id) <> 1
