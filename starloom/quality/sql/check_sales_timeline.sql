-- Customers and products with sales lines from before their first record.
WITH
    members AS (
        SELECT 'customer' AS dimension, cst_id::TEXT AS natural_key, cst_create_date AS known_since
        FROM ($silver_customers)
        UNION ALL
        SELECT 'product', prd_key, first(prd_start_dt ORDER BY prd_start_dt NULLS FIRST)
        FROM ($silver_products)
        GROUP BY prd_key
    ),
    lines AS (
        SELECT *, unnest(['customer', 'product']) AS dimension, unnest([sls_cust_id::TEXT, sls_prd_key]) AS natural_key
        FROM ($silver_sales)
    )
SELECT
    dimension, natural_key, known_since, min(sls_order_dt) AS first_order_date, count(*) AS early_lines,
    coalesce(sum(sls_sales), 0)::BIGINT AS early_amount
FROM lines JOIN members USING (dimension, natural_key)
WHERE sls_order_dt < known_since
GROUP BY ALL
