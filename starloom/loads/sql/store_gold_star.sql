-- The fact per order year and how well it links to the dimensions.
SELECT
    year(order_date)::INT AS order_year,
    count(*) AS fact_rows,
    coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount,
    coalesce(sum(quantity), 0)::BIGINT AS quantity,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT product_number) AS products,
    count(*) - count(customer_key) AS rows_without_customer,
    count(*) - count(product_key) AS rows_without_product
FROM ($star_lines)
GROUP BY ALL
