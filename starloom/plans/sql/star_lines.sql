-- The fact's rows with every column of both dimensions.
WITH
    sales (order_number, sold, buyer, order_date, shipping_date, due_date, sales_amount, quantity, price)
        AS ($silver_sales),
    products AS ($dim_products),
    customers AS ($dim_customers)
SELECT * EXCLUDE (sold, buyer)
FROM sales LEFT JOIN products ON product_number = sold LEFT JOIN customers ON customer_id = buyer
