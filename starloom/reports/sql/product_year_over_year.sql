-- Each product's yearly sales beside the year before.
WITH years AS (
    SELECT
        product_key,
        year(order_date)::INT AS order_year,
        product_number,
        coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
    FROM ($star_lines)
    WHERE product_key IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    years.*,
    previous.sales_amount AS previous_sales,
    if(previous_sales > 0, (years.sales_amount - previous_sales) / nullif(previous_sales, 0), NULL) AS growth,
    avg(years.sales_amount) OVER (PARTITION BY years.product_key) AS average_sales,
    ['down', 'flat', 'up'][sign(years.sales_amount - previous_sales) + 2] AS trend
FROM years
LEFT JOIN years AS previous ON previous.product_key = years.product_key AND previous.order_year + 1 = years.order_year
