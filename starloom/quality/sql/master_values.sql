-- The checked columns of the master tables as text, before and after cleaning.
WITH
    customers AS (SELECT 'bronze' AS layer, * FROM crm_cust_info UNION ALL SELECT 'silver', * FROM ($silver_customers)),
    products AS (
        SELECT 'bronze' AS layer, * FROM crm_prd_info
        UNION ALL BY NAME SELECT 'silver' AS layer, * FROM ($silver_products)
    ),
    demographics AS (
        SELECT 'bronze' AS layer, * FROM erp_cust_az12 UNION ALL SELECT 'silver', * FROM ($silver_demographics)
    ),
    locations AS (
        SELECT 'bronze' AS layer, * FROM erp_loc_a101 UNION ALL SELECT 'silver', cid, cntry FROM ($silver_locations)
    ),
    categories AS (SELECT unnest(['bronze', 'silver']) AS layer, * FROM erp_px_cat_g1v2)
SELECT
    layer, 'crm_cust_info' AS table_name, cst_id::TEXT AS key_value, MAP {'cst_firstname': cst_firstname} AS labels,
    'gender_status' AS profile, cst_gndr AS value, cst_marital_status AS second_value
FROM customers
UNION ALL
SELECT layer, 'crm_prd_info', prd_id::TEXT, MAP {'prd_nm': prd_nm}, 'product_line', prd_line, NULL FROM products
UNION ALL
SELECT layer, 'erp_cust_az12', cid, NULL, 'erp_gender', gen, NULL FROM demographics
UNION ALL
SELECT layer, 'erp_loc_a101', cid, NULL, 'country', cntry, NULL FROM locations
UNION ALL
SELECT
    layer, 'erp_px_cat_g1v2', id, MAP {'cat': cat, 'subcat': subcat, 'maintenance': maintenance},
    'maintenance', maintenance, NULL
FROM categories
