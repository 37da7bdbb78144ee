-- Totals for every combination of year, country and category.
SELECT
    grouping(order_year, country, category)::INT AS level,
    order_year, country, category,
    count(*) AS lines,
    count(DISTINCT order_number) AS orders,
    count(DISTINCT customer_key) AS customers,
    coalesce(sum(quantity), 0)::BIGINT AS quantity,
    coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
FROM (SELECT *, year(order_date)::INT AS order_year FROM ($star_lines))
GROUP BY CUBE (order_year, country, category)
HAVING count(*) > 0
