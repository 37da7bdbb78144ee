-- Orders and spending of every customer.
SELECT *, sales_amount / nullif(orders, 0) AS average_order_value
FROM (
    SELECT
        customer_key, customer_id, country,
        count(DISTINCT order_number) AS orders,
        count(DISTINCT product_key) AS products,
        coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount,
        coalesce(sum(quantity), 0)::BIGINT AS quantity,
        min(order_date) AS first_order_date,
        max(order_date) AS last_order_date
    FROM ($dim_customers) LEFT JOIN ($fact_sales) USING (customer_key)
    GROUP BY ALL
)
