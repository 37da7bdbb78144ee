-- Sales per order date and category.
SELECT
    sls_order_dt AS order_date,
    category,
    count(*) AS lines,
    coalesce(sum(sls_quantity), 0)::BIGINT AS quantity,
    coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
FROM ($category_lines)
WHERE sls_order_dt IS NOT NULL
GROUP BY ALL
