-- Each month's new, retained, returning and lost buyers.
WITH
    active AS (
        SELECT DISTINCT sls_cust_id AS buyer, date_trunc('month', sls_order_dt)::DATE AS order_month
        FROM ($silver_sales)
        WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
    ),
    moved_on AS (SELECT buyer, (order_month + INTERVAL 1 MONTH)::DATE AS order_month FROM active),
    firsts AS (SELECT buyer, min(order_month) AS first_month FROM active GROUP BY buyer)
SELECT
    order_month,
    count(active.buyer) AS active_customers,
    count(*) FILTER (first_month = order_month) AS new_customers,
    count(*) FILTER (active.buyer = moved_on.buyer) AS retained_customers,
    active_customers - new_customers - retained_customers AS returning_customers,
    count(*) - active_customers AS lost_customers
FROM active FULL JOIN moved_on USING (buyer, order_month) LEFT JOIN firsts ON firsts.buyer = active.buyer
GROUP BY order_month
HAVING active_customers > 0 OR order_month < DATE '2025-01-01'
