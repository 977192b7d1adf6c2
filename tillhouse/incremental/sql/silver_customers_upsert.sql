-- uses: customer_arrivals
-- let tidied = tidy_customer_records(crm_cust_info=customer_arrivals)
SELECT * EXCLUDE (file_id, arrival, line_no, place), file_id AS source_file_id,
       CASE WHEN min(arrival) OVER (PARTITION BY cst_id) > 0 THEN 'inserted'
            WHEN arrival = 0 THEN 'kept'
            ELSE 'updated' END AS action
FROM tidied
QUALIFY row_number() OVER (
    PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS FIRST, arrival DESC, line_no DESC) = 1
