-- The violations of the gold suite.
WITH
    customers AS ($dim_customers),
    products AS ($dim_products),
    fact AS ($fact_sales),
    checks (check_name, table_name, rows_checked, violations) AS (
        SELECT 'customer_key', 'dim_customers', count(*), count(DISTINCT customer_key) FILTER (repeated)
        FROM (SELECT *, count(*) OVER (PARTITION BY customer_key) > 1 AS repeated FROM customers)
        UNION ALL
        SELECT 'customer_id', 'dim_customers', count(*), count(DISTINCT customer_id) FILTER (repeated)
        FROM (SELECT *, count(*) OVER (PARTITION BY customer_id) > 1 AS repeated FROM customers)
        UNION ALL
        SELECT 'product_key', 'dim_products', count(*), count(DISTINCT product_key) FILTER (repeated)
        FROM (SELECT *, count(*) OVER (PARTITION BY product_key) > 1 AS repeated FROM products)
        UNION ALL
        SELECT 'product_number', 'dim_products', count(*), count(DISTINCT product_number) FILTER (repeated)
        FROM (SELECT *, count(*) OVER (PARTITION BY product_number) > 1 AS repeated FROM products)
        UNION ALL SELECT 'no_customer', 'fact_sales', count(*), count(*) - count(customer_key) FROM fact
        UNION ALL SELECT 'no_product', 'fact_sales', count(*), count(*) - count(product_key) FROM fact
        UNION ALL SELECT 'orphans', 'fact_sales', count(*), count(*) - count(customer_key + product_key) FROM fact
        UNION ALL
        SELECT 'extra_rows', 'fact_sales', count(*), count(*) - (SELECT count(*) FROM crm_sales_details) FROM fact
    )
SELECT *, violations = 0 AS passed FROM checks
