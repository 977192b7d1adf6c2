-- uses: ranked_customer_records
SELECT * EXCLUDE (flag_last) FROM ranked_customer_records WHERE flag_last = 1
