-- The name, the rows and the null values of each bronze table.
SELECT 'crm_cust_info', count(*), sum(list_sum([*COLUMNS(*)]))
FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM crm_cust_info)
UNION ALL
SELECT 'crm_prd_info', count(*), sum(list_sum([*COLUMNS(*)]))
FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM crm_prd_info)
UNION ALL
SELECT 'crm_sales_details', count(*), sum(list_sum([*COLUMNS(*)]))
FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM crm_sales_details)
UNION ALL
SELECT 'erp_cust_az12', count(*), sum(list_sum([*COLUMNS(*)]))
FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM erp_cust_az12)
UNION ALL
SELECT 'erp_loc_a101', count(*), sum(list_sum([*COLUMNS(*)]))
FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM erp_loc_a101)
UNION ALL
SELECT 'erp_px_cat_g1v2', count(*), sum(list_sum([*COLUMNS(*)]))
FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM erp_px_cat_g1v2)
