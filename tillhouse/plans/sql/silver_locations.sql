SELECT translate(cid, '-', '') AS cid,
       coalesce(MAP {'DE': 'Germany', 'US': 'United States', 'USA': 'United States'}[trim(cntry, ' ')],
                nullif(trim(cntry, ' '), ''), 'n/a') AS cntry
FROM erp_loc_a101
