-- How many rows of each table fail each quality rule.
SELECT 'crm_cust_info' AS table_name, count(*) AS row_count,
       unnest(['repeated_id', 'missing_id', 'padded_name', 'padded_number']) AS rule,
       unnest([count(cst_id) - count(DISTINCT cst_id), count(*) - count(cst_id),
               count(*) FILTER (regexp_matches(cst_firstname, '^ | $') OR regexp_matches(cst_lastname, '^ | $')),
               count(*) FILTER (regexp_matches(cst_key, '^ | $'))]) AS failures
FROM crm_cust_info
UNION ALL
SELECT 'crm_prd_info', count(*),
       unnest(['repeated_id', 'padded_name', 'missing_or_negative_cost', 'ends_before_start']),
       unnest([count(prd_id) - count(DISTINCT prd_id),
               count(*) FILTER (regexp_matches(prd_nm, '^ | $')), count(*) FILTER ((prd_cost >= 0) IS NOT TRUE),
               count(*) FILTER (prd_end_dt < prd_start_dt)])
FROM crm_prd_info
UNION ALL
SELECT 'crm_sales_details', count(*), unnest(['missing_order_date', 'conflicting_measures']),
       unnest([count(*) - count(sls_order_dt) FILTER (
           typeof(sls_order_dt) = 'DATE'
           OR regexp_full_match(sls_order_dt::TEXT, '\d{8}') AND try_strptime(sls_order_dt::TEXT, '%Y%m%d') IS NOT NULL
       ), count(*) FILTER (
           (sls_quantity > 0 AND sls_price > 0 AND sls_sales = sls_quantity::HUGEINT * sls_price) IS NOT TRUE)])
FROM crm_sales_details
UNION ALL
SELECT 'erp_cust_az12', count(*), unnest(['repeated_id', 'born_in_future', 'padded_id']),
       unnest([count(cid) - count(DISTINCT cid),
               count(*) FILTER (bdate > DATE '2025-01-01'), count(*) FILTER (regexp_matches(cid, '^ | $'))])
FROM erp_cust_az12
UNION ALL
SELECT 'erp_loc_a101', count(*), unnest(['repeated_id', 'padded_country', 'padded_id']),
       unnest([count(cid) - count(DISTINCT cid),
               count(*) FILTER (regexp_matches(cntry, '^ | $')), count(*) FILTER (regexp_matches(cid, '^ | $'))])
FROM erp_loc_a101
