-- Orders whose lines disagree or repeat.
SELECT
    sls_ord_num AS order_number,
    sum(copies)::BIGINT AS lines,
    count(DISTINCT sls_cust_id) AS customers,
    count(DISTINCT sls_order_dt) AS order_dates,
    sum(copies - 1)::BIGINT AS surplus_lines,
    coalesce(sum((copies - 1) * sls_sales), 0)::BIGINT AS surplus_amount
FROM (SELECT *, count(*) AS copies FROM ($silver_sales) GROUP BY ALL)
WHERE sls_ord_num IS NOT NULL
GROUP BY sls_ord_num
HAVING customers > 1 OR order_dates > 1 OR surplus_lines > 0
