-- Cleaned sales per order, with how punctually all of it was shipped.
SELECT
    sls_ord_num AS order_number,
    if(count(DISTINCT sls_cust_id) = 1, max(sls_cust_id), NULL) AS customer_id,
    min(sls_order_dt) AS order_date,
    if(bool_or(sls_ship_dt IS NULL), NULL, max(sls_ship_dt)) AS completion_date,
    count(*) AS lines,
    count(*) FILTER (sls_ship_dt > sls_due_dt) AS late_lines,
    coalesce(sum(sls_quantity), 0)::BIGINT AS quantity,
    coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount,
    CASE
        WHEN late_lines > 0 THEN 'late'
        WHEN bool_or(sls_ship_dt IS NULL OR sls_due_dt IS NULL) THEN 'unknown'
        ELSE 'on_time'
    END AS delivery
FROM ($silver_sales)
WHERE sls_ord_num IS NOT NULL
GROUP BY sls_ord_num
