-- The findings of the silver suite.
WITH
    keys AS (FROM ($check_source_keys) WHERE layer = 'silver'),
    master AS (FROM ($master_values) WHERE layer = 'silver'),
    padded AS (FROM master WHERE list_bool_or([label <> trim(label, ' ') FOR label IN map_values(labels)])),
    checks (check_name, findings) AS (
        SELECT 'customer_id', count(*) FROM keys WHERE table_name = 'crm_cust_info'
        UNION ALL SELECT 'product_id', count(*) FROM keys WHERE table_name = 'crm_prd_info'
        UNION ALL SELECT 'first_name_spaces', count(*) FROM padded WHERE table_name = 'crm_cust_info'
        UNION ALL SELECT 'product_name_spaces', count(*) FROM padded WHERE table_name = 'crm_prd_info'
        UNION ALL SELECT 'category_spaces', count(*) FROM padded WHERE table_name = 'erp_px_cat_g1v2'
        UNION ALL SELECT 'product_cost', count(*) FROM ($check_product_costs) WHERE layer = 'silver'
        UNION ALL SELECT 'product_period', count(*) FROM ($check_product_periods)
        UNION ALL SELECT 'ship_date', count(*) FROM ($check_ship_before_order)
        UNION ALL SELECT 'birthdate', count(*) FROM ($check_birthdates) WHERE layer = 'silver'
        UNION ALL SELECT 'amounts', count(*) FROM ($check_sales_amounts) WHERE layer = 'bronze'
        UNION ALL
        SELECT 'order_date', count(*) FROM crm_sales_details WHERE sls_order_dt NOT BETWEEN 19000101 AND 20500101
    )
SELECT *, findings = 0 AS passed FROM checks
UNION ALL
SELECT profile, count(layer), NULL
FROM unnest(['gender_status', 'product_line', 'erp_gender', 'country', 'maintenance']) AS profiles (profile)
LEFT JOIN (SELECT DISTINCT layer, profile, value, second_value FROM master) USING (profile)
GROUP BY profile
