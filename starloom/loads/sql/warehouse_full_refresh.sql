-- The star that the delivery alone gives.
WITH $delivered_tables
SELECT
    order_number, order_date, sales_amount, quantity, price, customer_key, product_key,
    customer_id, country, gender, product_number, category
FROM ($star_lines)
