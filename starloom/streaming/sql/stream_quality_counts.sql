-- Violations per order month and rule.
SELECT
    order_month,
    check_name,
    count(*) AS lines,
    count(*) FILTER (broken) AS violations,
    violations * 50 > lines AS alert
FROM (
    SELECT
        date_trunc('month', ordered)::DATE AS order_month,
        sls_order_dt NOT BETWEEN 19000101 AND 20500101 AS order_date,
        ordered > shipped AS ship_date,
        (sls_quantity > 0 AND sls_price > 0 AND sls_sales = expected_amount) IS NOT TRUE AS amounts,
        (sls_cust_id IN (SELECT cst_id FROM crm_cust_info)) IS NOT TRUE AS customer
    FROM ($sales_before_and_after)
) UNPIVOT INCLUDE NULLS (broken FOR check_name IN (order_date, ship_date, amounts, customer))
GROUP BY order_month, check_name
