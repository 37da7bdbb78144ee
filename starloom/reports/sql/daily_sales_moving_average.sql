-- Daily sales per product line with moving averages and the year to date.
SELECT
    *,
    sum(sales_amount) OVER (calendar RANGE INTERVAL 6 DAYS PRECEDING) / 7 AS average_7_days,
    sum(sales_amount) OVER (calendar RANGE INTERVAL 27 DAYS PRECEDING) / 28 AS average_28_days,
    sum(sales_amount) OVER (PARTITION BY product_line, year(order_date) ORDER BY order_date)::BIGINT AS year_to_date
FROM (
    SELECT product_line, order_date, coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
    FROM ($star_lines)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
WINDOW calendar AS (PARTITION BY product_line ORDER BY order_date)
