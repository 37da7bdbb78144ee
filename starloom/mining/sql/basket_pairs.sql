-- Products that share at least three orders.
WITH items AS (SELECT *, count(*) OVER (PARTITION BY item) AS orders FROM ($order_items))
SELECT
    a.item AS product_a,
    b.item AS product_b,
    count(*) AS orders_both,
    a.orders AS orders_a,
    b.orders AS orders_b,
    orders_both / orders_a AS confidence_a_to_b,
    orders_both / orders_b AS confidence_b_to_a,
    orders_both * (SELECT count(DISTINCT basket) FROM items) / (orders_a * orders_b) AS lift
FROM items AS a JOIN items AS b ON a.basket = b.basket AND a.item < b.item
GROUP BY a.item, b.item, a.orders, b.orders
HAVING count(*) >= 3
