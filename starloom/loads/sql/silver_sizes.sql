-- The name, the rows and the null values of each silver table.
SELECT 'crm_cust_info', count(*), sum(list_sum([*COLUMNS(*)]))
FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM ($silver_customers))
UNION ALL
SELECT 'crm_prd_info', count(*), sum(list_sum([*COLUMNS(*)]))
FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM ($silver_products))
UNION ALL
SELECT 'crm_sales_details', count(*), sum(list_sum([*COLUMNS(*)]))
FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM ($silver_sales))
UNION ALL
SELECT 'erp_cust_az12', count(*), sum(list_sum([*COLUMNS(*)]))
FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM ($silver_demographics))
UNION ALL
SELECT 'erp_loc_a101', count(*), sum(list_sum([*COLUMNS(*)]))
FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM ($silver_locations))
UNION ALL
SELECT 'erp_px_cat_g1v2', count(*), sum(list_sum([*COLUMNS(*)]))
FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM ($silver_categories))
