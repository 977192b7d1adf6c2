-- The raw order lines, each with its lowest impossible date, if it has one.
SELECT *, list_min([
    value FOR value IN [sls_order_dt, sls_ship_dt, sls_due_dt]
    IF length(value::TEXT) = 8 AND (value < 0 OR try_strptime(value::TEXT, '%Y%m%d') IS NULL)
]) AS bad_value
FROM crm_sales_details
