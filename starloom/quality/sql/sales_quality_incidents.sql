-- The days on which a rule failed at least ten times, and four times as often as in the 56 days before.
WITH
    verdicts AS (
        SELECT
            list_any_value([
                try_strptime(n::TEXT, '%Y%m%d')::DATE FOR n IN [sls_order_dt, sls_ship_dt, sls_due_dt]
                IF n BETWEEN 19000101 AND 20500101
            ]) AS placed,
            sls_order_dt NOT BETWEEN 19000101 AND 20500101 AS order_date,
            ordered > shipped AS ship_date,
            (sls_quantity > 0 AND sls_price > 0 AND sls_sales = expected_amount) IS NOT TRUE AS amounts,
            NOT EXISTS (FROM crm_cust_info WHERE cst_id = sls_cust_id) AS customer
        FROM ($sales_before_and_after)
    ),
    days AS (
        SELECT placed AS ordered, check_name, count(*) AS lines, count(*) FILTER (broken) AS violations
        FROM verdicts UNPIVOT INCLUDE NULLS (broken FOR check_name IN (order_date, ship_date, amounts, customer))
        GROUP BY ALL
    )
SELECT
    today.ordered AS order_date,
    today.check_name,
    today.lines,
    today.violations,
    today.violations / today.lines AS share,
    sum(earlier.violations) / sum(earlier.lines) AS usual_share
FROM days AS today JOIN days AS earlier
    ON earlier.check_name = today.check_name AND today.ordered - earlier.ordered BETWEEN 1 AND 56
GROUP BY today.ordered, today.check_name, today.lines, today.violations
HAVING sum(earlier.lines) >= 100 AND today.violations >= 10 AND share >= usual_share * 4
