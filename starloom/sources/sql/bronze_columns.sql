-- The columns of the six raw tables, with the extract that feeds each table and its place in the load.
SELECT step, table_name, extract_name, column_name, ordinal_position AS place, data_type
FROM (
    VALUES
        (1, 'crm_cust_info', 'cust_info'), (2, 'crm_prd_info', 'prd_info'), (3, 'crm_sales_details', 'sales_details'),
        (4, 'erp_cust_az12', 'cust_az12'), (5, 'erp_loc_a101', 'loc_a101'), (6, 'erp_px_cat_g1v2', 'px_cat_g1v2')
) AS extracts (step, table_name, extract_name)
JOIN information_schema.columns USING (table_name)
