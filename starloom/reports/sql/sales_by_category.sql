-- Sales per product category.
SELECT *, sales_amount / nullif(sum(sales_amount) OVER (), 0) AS sales_share
FROM (
    SELECT
        category,
        count(*) AS lines,
        count(DISTINCT sls_ord_num) AS orders,
        coalesce(sum(sls_quantity), 0)::BIGINT AS quantity,
        coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
    FROM ($category_lines)
    GROUP BY ALL
)
