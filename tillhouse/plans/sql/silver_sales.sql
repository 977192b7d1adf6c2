SELECT * REPLACE (
    if(sls_order_dt BETWEEN 1e7 AND 1e8 - 1, try_strptime(sls_order_dt::TEXT, '%Y%m%d')::DATE, NULL) AS sls_order_dt,
    if(sls_ship_dt BETWEEN 1e7 AND 1e8 - 1, try_strptime(sls_ship_dt::TEXT, '%Y%m%d')::DATE, NULL) AS sls_ship_dt,
    if(sls_due_dt BETWEEN 1e7 AND 1e8 - 1, try_strptime(sls_due_dt::TEXT, '%Y%m%d')::DATE, NULL) AS sls_due_dt,
    coalesce(try_cast(sls_quantity * abs(r.sls_price::HUGEINT) AS BIGINT), if(r.sls_sales > 0, r.sls_sales, NULL))
        AS sls_sales,
    if(r.sls_price > 0, r.sls_price, try_cast(
        (2 * r.sls_sales::HUGEINT + sign(r.sls_sales) * abs(sls_quantity::HUGEINT))
        // nullif(2 * sls_quantity::HUGEINT, 0) AS BIGINT)) AS sls_price)
FROM crm_sales_details r
