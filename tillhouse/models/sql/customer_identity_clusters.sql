WITH RECURSIVE links AS (
    SELECT DISTINCT a.cst_id, b.cst_id AS other
    FROM crm_cust_info a JOIN crm_cust_info b USING (cst_key)
    WHERE trim(cst_key, ' ') <> '' AND a.cst_id <> b.cst_id
), reached AS (
    SELECT cst_id, cst_id AS other FROM crm_cust_info WHERE cst_id IS NOT NULL
    UNION
    SELECT reached.cst_id, links.other FROM reached JOIN links ON links.cst_id = reached.other
)
SELECT cst_id, min(other) AS master_id, count(*) AS cluster_size FROM reached GROUP BY cst_id
