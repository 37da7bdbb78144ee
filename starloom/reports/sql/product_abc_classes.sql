-- Products in classes by their cumulative share of sales.
SELECT
    * EXCLUDE (so_far, overall),
    so_far / overall AS cumulative_share,
    CASE
        WHEN (so_far - sales_amount) * 100 < overall * 80 THEN 'A'
        WHEN (so_far - sales_amount) * 100 < overall * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (
    SELECT
        *,
        row_number() OVER best_first AS position,
        sum(sales_amount) OVER best_first AS so_far,
        sum(sales_amount) OVER () AS overall
    FROM (SELECT product_key, product_number, sum(sales_amount)::BIGINT AS sales_amount FROM ($star_lines) GROUP BY ALL)
    WHERE product_key IS NOT NULL AND sales_amount > 0
    WINDOW best_first AS (ORDER BY sales_amount DESC, product_key)
)
