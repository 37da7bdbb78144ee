-- Natural keys that repeat in a dimension, and what they add to the fact.
WITH repeated AS (
    SELECT dimension, natural_key, count(*) AS duplicate_count, min(surrogate) AS first_key
    FROM (
        SELECT 'customer', customer_id::TEXT, customer_key FROM ($dim_customers)
        UNION ALL
        SELECT 'product', product_number, product_key FROM ($dim_products)
    ) AS keys (dimension, natural_key, surrogate)
    GROUP BY ALL
    HAVING count(natural_key) > 1
)
SELECT
    repeated.*,
    coalesce(lines, 0) AS sales_lines,
    sales_lines * (duplicate_count - 1) AS extra_rows,
    coalesce(sales_amount, 0) * (duplicate_count - 1) AS extra_amount
FROM repeated LEFT JOIN ($sales_by_natural_key) USING (dimension, natural_key)
