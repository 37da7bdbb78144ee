-- Totals by country and category of the present star, and of the one that the next extracts give.
SELECT
    stage,
    country,
    category,
    count(*) AS lines,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT product_number) AS products,
    coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
FROM (
    SELECT 'after_failure' AS stage, * FROM ($star_lines)
    UNION ALL
    (
        WITH crm_cust_info AS (FROM crm_cust_info_next), crm_prd_info AS (FROM crm_prd_info_next)
        SELECT 'after_publish', * FROM ($star_lines)
    )
)
GROUP BY ALL
