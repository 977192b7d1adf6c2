-- uses: tidy_customer_records
SELECT * EXCLUDE (place) FROM tidy_customer_records WHERE place = 1
