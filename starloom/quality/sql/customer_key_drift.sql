-- Customers and their sales by what a full load of the next extract does to their first surrogate key.
WITH
    present AS (SELECT customer_id, min(customer_key) AS old_key FROM ($dim_customers) GROUP BY customer_id),
    reloaded AS (
        WITH crm_cust_info AS (FROM crm_cust_info_next)
        SELECT customer_id, min(customer_key) AS new_key FROM ($dim_customers) GROUP BY customer_id
    ),
    outcomes AS (
        SELECT
            customer_id,
            CASE
                WHEN old_key IS NULL THEN 'added'
                WHEN new_key IS NULL THEN 'removed'
                WHEN old_key = new_key THEN 'kept'
                ELSE 'shifted'
            END AS outcome
        FROM present FULL JOIN reloaded USING (customer_id)
    )
SELECT
    outcome,
    count(DISTINCT customer_id) AS customers,
    count(sls_cust_id) AS sales_lines,
    coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
FROM outcomes LEFT JOIN ($silver_sales) ON sls_cust_id = customer_id
GROUP BY outcome
