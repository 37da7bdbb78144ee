-- Each category's change in revenue from one year to the next, split by cause.
WITH
    yearly AS (
        SELECT product_key, category, year(order_date)::INT AS y, sum(quantity) AS units, sum(sales_amount) AS revenue
        FROM ($star_lines)
        WHERE product_key IS NOT NULL AND order_date IS NOT NULL AND quantity > 0 AND sales_amount > 0
        GROUP BY ALL
    ),
    compared AS (
        SELECT
            coalesce(now.category, past.category) AS category,
            coalesce(now.y, past.y + 1) AS order_year,
            now.revenue AS revenue,
            past.revenue AS before,
            (now.units - past.units) * past.revenue // past.units AS by_volume
        FROM yearly AS now FULL JOIN yearly AS past ON past.product_key = now.product_key AND past.y + 1 = now.y
    )
SELECT
    category,
    order_year,
    coalesce(sum(before), 0)::BIGINT AS previous_sales,
    coalesce(sum(revenue) FILTER (before IS NULL), 0)::BIGINT AS new_products,
    coalesce(-sum(before) FILTER (revenue IS NULL), 0)::BIGINT AS dropped_products,
    coalesce(sum(by_volume), 0)::BIGINT AS volume_effect,
    coalesce(sum(revenue - before - by_volume), 0)::BIGINT AS price_effect,
    coalesce(sum(revenue), 0)::BIGINT AS sales_amount
FROM compared
GROUP BY category, order_year
HAVING order_year <= (SELECT max(y) FROM yearly)
