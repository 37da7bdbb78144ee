-- Sales and category rank of every product.
SELECT *, rank() OVER (PARTITION BY category ORDER BY sales_amount DESC) AS category_rank
FROM (
    SELECT
        product_key, product_number, product_name, category,
        coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount,
        coalesce(sum(quantity), 0)::BIGINT AS quantity,
        count(DISTINCT order_number) AS orders,
        count(DISTINCT customer_key) AS buyers,
        max(order_date) AS last_order_date
    FROM ($dim_products) LEFT JOIN ($fact_sales) USING (product_key)
    GROUP BY ALL
)
