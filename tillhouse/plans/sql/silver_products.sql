SELECT prd_id, translate(r.prd_key[:5], '-', '_') AS cat_id, r.prd_key[7:] AS prd_key, prd_nm,
       ifnull(r.prd_cost, 0) AS prd_cost,
       coalesce(MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other Sales', 'T': 'Touring'}[upper(trim(r.prd_line, ' '))],
                'n/a') AS prd_line,
       prd_start_dt, lead(prd_start_dt) OVER versions - 1 AS prd_end_dt
FROM crm_prd_info r
WINDOW versions AS (PARTITION BY r.prd_key ORDER BY r.prd_start_dt, r.prd_id, r.prd_nm, r.prd_cost, r.prd_line)
