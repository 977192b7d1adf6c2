-- uses: bronze_customers, silver_customers
-- let refreshed = silver_customers(crm_cust_info=bronze_customers)
SELECT *
FROM (
    SELECT cst_id, unnest(names[2:]) AS column_name, if(before IS NULL, 'insert', 'update') AS change_type,
           unnest(before[2:]) AS old_value, unnest(after[2:]) AS new_value
    FROM (SELECT cst_id, [UNPACK(COLUMNS(*)::TEXT)] AS after FROM refreshed)
    LEFT JOIN (SELECT cst_id, [UNPACK(COLUMNS(*)::TEXT)] AS before FROM silver_customers) USING (cst_id)
    JOIN feed_layouts ON table_name = 'crm_cust_info'
)
WHERE old_value IS DISTINCT FROM new_value
