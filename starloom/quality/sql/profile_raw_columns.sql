-- Statistics of every column of the six raw tables.
WITH profiles AS (
    (WITH profiled AS (FROM crm_cust_info) SELECT 'crm_cust_info' AS table_name, * FROM ($column_profile))
    UNION ALL (WITH profiled AS (FROM crm_prd_info) SELECT 'crm_prd_info', * FROM ($column_profile))
    UNION ALL (WITH profiled AS (FROM crm_sales_details) SELECT 'crm_sales_details', * FROM ($column_profile))
    UNION ALL (WITH profiled AS (FROM erp_cust_az12) SELECT 'erp_cust_az12', * FROM ($column_profile))
    UNION ALL (WITH profiled AS (FROM erp_loc_a101) SELECT 'erp_loc_a101', * FROM ($column_profile))
    UNION ALL (WITH profiled AS (FROM erp_px_cat_g1v2) SELECT 'erp_px_cat_g1v2', * FROM ($column_profile))
)
SELECT profiles.* REPLACE (
    if(data_type = 'TIMESTAMP', min_value[:19], min_value) AS min_value,
    if(data_type = 'TIMESTAMP', max_value[:19], max_value) AS max_value,
    if(data_type = 'VARCHAR', max_length, NULL) AS max_length,
    if(data_type = 'VARCHAR', blank_count, NULL) AS blank_count,
    if(data_type = 'VARCHAR', too_long_count, NULL) AS too_long_count
)
FROM profiles JOIN ($bronze_columns) USING (table_name, column_name)
