-- One row per cleaned sales line, with the highest matching keys or 0.
WITH
    products AS ($dim_products),
    customers AS ($dim_customers),
    lines AS (
        SELECT
            *,
            (SELECT max(product_key) FROM products WHERE product_number = sls_prd_key) AS exact,
            (
                SELECT max(product_key) FROM products
                WHERE translate(trim(product_number, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
                    = translate(trim(sls_prd_key, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            ) AS loose,
            (SELECT max(customer_key) FROM customers WHERE customer_id = sls_cust_id) AS buyer
        FROM ($silver_sales)
    )
SELECT
    sls_ord_num AS order_number, coalesce(exact, loose, 0) AS product_key, coalesce(buyer, 0) AS customer_key,
    sls_order_dt AS order_date, sls_ship_dt AS shipping_date, sls_due_dt AS due_date, sls_sales AS sales_amount,
    sls_quantity AS quantity, sls_price AS price, exact IS NULL AND loose IS NOT NULL AS product_repaired
FROM lines
