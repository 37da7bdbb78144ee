-- The join keys of both layers, counted by their pattern of letters and digits.
WITH join_keys (layer, table_name, column_name, value) AS (
    SELECT 'bronze', 'crm_cust_info', 'cst_key', cst_key FROM crm_cust_info
    UNION ALL SELECT 'silver', 'crm_cust_info', 'cst_key', cst_key FROM ($silver_customers)
    UNION ALL SELECT 'bronze', 'crm_prd_info', 'prd_key', prd_key FROM crm_prd_info
    UNION ALL SELECT 'silver', 'crm_prd_info', 'prd_key', prd_key FROM ($silver_products)
    UNION ALL SELECT unnest(['bronze', 'silver']), 'crm_sales_details', 'sls_prd_key', sls_prd_key
        FROM crm_sales_details
    UNION ALL SELECT 'bronze', 'erp_cust_az12', 'cid', cid FROM erp_cust_az12
    UNION ALL SELECT 'silver', 'erp_cust_az12', 'cid', cid FROM ($silver_demographics)
    UNION ALL SELECT 'bronze', 'erp_loc_a101', 'cid', cid FROM erp_loc_a101
    UNION ALL SELECT 'silver', 'erp_loc_a101', 'cid', cid FROM ($silver_locations)
    UNION ALL SELECT unnest(['bronze', 'silver']), 'erp_px_cat_g1v2', 'id', id FROM erp_px_cat_g1v2
)
SELECT
    layer, table_name, column_name,
    value.regexp_replace('[A-Z]', 'A', 'g').regexp_replace('[a-z]', 'a', 'g').regexp_replace('[0-9]', '9', 'g')
        AS format,
    count(*) AS row_count, count(DISTINCT value) AS distinct_count, min(value) AS example
FROM join_keys
GROUP BY ALL
