-- For each declared dependency, the keys with several values and the rows outside their key's commonest one.
WITH
    pairs (table_name, key, dependent, key_value, value) AS (
        SELECT 'crm_cust_info', 'cst_key', 'cst_id', cst_key, cst_id::TEXT FROM ($silver_customers)
        UNION ALL SELECT 'crm_prd_info', 'prd_id', 'prd_key', prd_id::TEXT, prd_key FROM ($silver_products)
        UNION ALL SELECT 'crm_prd_info', 'prd_key', 'cat_id', prd_key, cat_id FROM ($silver_products)
        UNION ALL
        SELECT 'crm_sales_details', 'sls_ord_num', 'sls_cust_id', sls_ord_num, sls_cust_id::TEXT FROM ($silver_sales)
        UNION ALL
        SELECT 'crm_sales_details', 'sls_ord_num', 'sls_order_dt', sls_ord_num, sls_order_dt::TEXT FROM ($silver_sales)
        UNION ALL SELECT 'erp_cust_az12', 'cid', 'bdate', cid, bdate::TEXT FROM ($silver_demographics)
        UNION ALL SELECT 'erp_cust_az12', 'cid', 'gen', cid, gen FROM ($silver_demographics)
        UNION ALL SELECT 'erp_loc_a101', 'cid', 'cntry', cid, cntry FROM ($silver_locations)
        UNION ALL SELECT 'erp_px_cat_g1v2', 'id', 'subcat', id, subcat FROM erp_px_cat_g1v2
        UNION ALL SELECT 'erp_px_cat_g1v2', 'subcat', 'cat', subcat, cat FROM erp_px_cat_g1v2
    ),
    declared (table_name, key, dependent) AS (
        VALUES
            ('crm_cust_info', 'cst_key', 'cst_id'),
            ('crm_prd_info', 'prd_id', 'prd_key'), ('crm_prd_info', 'prd_key', 'cat_id'),
            ('crm_sales_details', 'sls_ord_num', 'sls_cust_id'), ('crm_sales_details', 'sls_ord_num', 'sls_order_dt'),
            ('erp_cust_az12', 'cid', 'bdate'), ('erp_cust_az12', 'cid', 'gen'),
            ('erp_loc_a101', 'cid', 'cntry'),
            ('erp_px_cat_g1v2', 'id', 'subcat'), ('erp_px_cat_g1v2', 'subcat', 'cat')
    ),
    judged AS (
        SELECT *, value != mode(value) OVER (PARTITION BY table_name, key, dependent, key_value) AS strays
        FROM pairs
        WHERE key_value IS NOT NULL AND value IS NOT NULL
    )
SELECT
    table_name, key, dependent,
    count(value) AS rows_checked,
    count(DISTINCT key_value) AS keys,
    count(DISTINCT key_value) FILTER (strays) AS conflicting_keys,
    count(*) FILTER (strays) AS rows_to_fix,
    conflicting_keys = 0 AS passed
FROM declared LEFT JOIN judged USING (table_name, key, dependent)
GROUP BY table_name, key, dependent
