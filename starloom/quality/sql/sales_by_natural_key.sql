-- The cleaned sales per customer id and per product number.
SELECT
    dimension,
    natural_key,
    count(*) AS lines,
    coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount,
    min(sls_order_dt) AS first_order_date,
    max(sls_order_dt) AS last_order_date
FROM (
    SELECT *, unnest(['customer', 'product']) AS dimension, unnest([sls_cust_id::TEXT, sls_prd_key]) AS natural_key
    FROM ($silver_sales)
)
GROUP BY ALL
