-- Keys in the sales that the master data lacks.
WITH
    products AS ($silver_products),
    master (dimension, natural_key) AS (
        SELECT 'customer', cst_id::TEXT FROM crm_cust_info UNION SELECT 'product', prd_key FROM products
    )
SELECT
    *,
    (
        SELECT min(prd_key) FROM products
        WHERE dimension = 'product'
            AND translate(trim(prd_key, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
                = translate(trim(natural_key, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    ) AS suggested_key
FROM (FROM ($sales_by_natural_key) ANTI JOIN master USING (dimension, natural_key))
