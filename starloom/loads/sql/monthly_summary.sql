-- The measures per month and product of a relation named sales.
SELECT
    date_trunc('month', sls_order_dt)::DATE AS order_month,
    sls_prd_key AS product_number,
    count(*) AS lines,
    count(DISTINCT sls_ord_num) AS orders,
    coalesce(sum(sls_quantity), 0)::BIGINT AS quantity,
    coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
FROM sales
GROUP BY ALL
