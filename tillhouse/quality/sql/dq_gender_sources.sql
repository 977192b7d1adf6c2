-- uses: silver_customers, silver_demographics
SELECT cst_gndr AS crm_gender, coalesce(gen, 'missing') AS erp_gender,
       CASE WHEN cst_gndr <> 'n/a' THEN 'crm' WHEN gen <> 'n/a' THEN 'erp' ELSE 'none' END AS chosen_source,
       if(cst_gndr = 'n/a', ifnull(gen, 'n/a'), cst_gndr) AS gender,
       concat(cst_gndr, gen) IN ('FemaleMale', 'MaleFemale') AS conflict, count(*) AS pair_count
FROM silver_customers LEFT JOIN silver_demographics ON cst_key = cid
GROUP BY cst_gndr, gen
