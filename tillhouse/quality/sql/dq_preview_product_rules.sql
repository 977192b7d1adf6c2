SELECT prd_id, prd_key AS raw_key, translate(prd_key[:5], '-', '_') AS cat_id, prd_key[7:] AS product_number, prd_nm,
       prd_start_dt, prd_end_dt AS old_end_dt, lead(prd_start_dt) OVER versions - 1 AS new_end_dt,
       old_end_dt IS DISTINCT FROM new_end_dt AS end_changed
FROM crm_prd_info
WINDOW versions AS (PARTITION BY prd_key ORDER BY prd_start_dt, prd_id, prd_nm, prd_cost, prd_line, prd_end_dt)
