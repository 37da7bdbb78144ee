-- The fact once the late customers whom the first load lacked follow its last key.
WITH
    known AS MATERIALIZED ($dim_customers),
    newcomers AS (
        WITH crm_cust_info AS (FROM crm_cust_info_late ANTI JOIN known ON cst_id = customer_id) FROM ($dim_customers)
    ),
    all_customers AS (
        SELECT customer_key, customer_id FROM known
        UNION ALL
        SELECT customer_key + (SELECT count(*) FROM known), customer_id FROM newcomers
    ),
    lines (order_number, sold, buyer, order_date, shipping_date, due_date, sales_amount, quantity, price)
        AS ($silver_sales)
SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date, sales_amount, quantity, price
FROM lines LEFT JOIN ($dim_products) ON product_number = sold LEFT JOIN all_customers ON customer_id = buyer
