-- uses: tidy_customer_records
WITH states AS (
    SELECT *, max(cst_create_date) OVER (PARTITION BY cst_id) AS last_dated
    FROM tidy_customer_records QUALIFY place = min(place) OVER (PARTITION BY cst_id, cst_create_date)
), started AS (
    SELECT *, coalesce(cst_create_date, if(last_dated < DATE '9999-12-31', last_dated + 1, last_dated)) AS valid_from
    FROM states
)
SELECT * EXCLUDE (cst_create_date, place, last_dated),
       lag(valid_from) OVER (PARTITION BY cst_id ORDER BY place) - 1 AS valid_to, place = 1 AS is_current,
       cst_create_date IS NULL AS is_undated
FROM started
