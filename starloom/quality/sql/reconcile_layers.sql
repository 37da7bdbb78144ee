-- Sales rows and amounts of each layer per order year.
WITH
    lines AS (
        SELECT
            year(ordered)::INT AS order_year,
            count(*) AS line_count,
            coalesce(sum(sls_sales), 0)::BIGINT AS bronze_amount,
            coalesce(sum(amount), 0)::BIGINT AS silver_amount
        FROM ($sales_before_and_after)
        GROUP BY ALL
    ),
    fact AS (
        SELECT
            year(order_date) AS fact_year,
            count(*) AS gold_rows,
            coalesce(sum(sales_amount), 0)::BIGINT AS gold_amount,
            coalesce(sum(sales_amount) FILTER (customer_key + product_key IS NOT NULL), 0)::BIGINT AS linked_amount
        FROM ($fact_sales)
        GROUP BY ALL
    )
SELECT
    order_year, line_count AS bronze_rows, line_count AS silver_rows, gold_rows,
    bronze_amount, silver_amount, gold_amount, linked_amount,
    gold_rows = line_count AND gold_amount = silver_amount AS balanced
FROM lines JOIN fact ON order_year IS NOT DISTINCT FROM fact_year
