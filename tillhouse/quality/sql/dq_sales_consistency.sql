-- uses: sales_before_and_after
SELECT sls_ord_num, sls_prd_key, raw.sls_sales AS old_sales, sls_quantity, raw.sls_price AS old_price,
       sls_sales AS new_sales, if(old_price > 0, old_price, old_sales / nullif(sls_quantity, 0)) AS new_price
FROM sales_before_and_after
WHERE (sls_quantity > 0 AND old_price > 0 AND old_sales = sls_quantity::HUGEINT * old_price) IS NOT TRUE
