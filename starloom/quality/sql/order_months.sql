-- The totals of each order in each month in which it has lines.
SELECT
    sls_ord_num, date_trunc('month', sls_order_dt)::DATE AS order_month, count(*) AS lines,
    coalesce(sum(sls_quantity), 0) AS quantity, coalesce(sum(sls_sales), 0) AS amount
FROM ($silver_sales)
GROUP BY ALL
