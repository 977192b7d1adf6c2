-- uses: customer_arrivals
SELECT cst_id AS customer_id, row_number() OVER (ORDER BY min(arrival), cst_id) AS customer_key,
       first(file_id ORDER BY arrival) AS first_file_id
FROM customer_arrivals
WHERE cst_id IS NOT NULL
GROUP BY cst_id
