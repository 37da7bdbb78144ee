-- Monthly sales with a running total and the change on the month before.
WITH months AS (
    SELECT
        date_trunc('month', order_date)::DATE AS order_month,
        coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount,
        coalesce(sum(quantity), 0)::BIGINT AS quantity,
        count(DISTINCT order_number) AS orders,
        count(DISTINCT customer_key) AS customers
    FROM ($fact_sales)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    months.*,
    sum(months.sales_amount) OVER (ORDER BY months.order_month)::BIGINT AS running_sales,
    months.sales_amount - previous.sales_amount AS sales_change,
    sales_change / nullif(previous.sales_amount, 0) AS change_ratio
FROM months LEFT JOIN months AS previous ON previous.order_month + INTERVAL 1 MONTH = months.order_month
