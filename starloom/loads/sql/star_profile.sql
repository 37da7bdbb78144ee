-- Rows, nulls and distinct values of each gold column; zeros for an empty table.
WITH declared (table_name, column_name) AS (
    SELECT 'dim_customers', column_name FROM (DESCRIBE $dim_customers)
    UNION ALL SELECT 'dim_products', column_name FROM (DESCRIBE $dim_products)
    UNION ALL SELECT 'fact_sales', column_name FROM (DESCRIBE $fact_sales)
)
SELECT
    table_name AS view_name,
    column_name,
    count(cells.column_name) AS row_count,
    row_count - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count
FROM declared LEFT JOIN ($star_cells) AS cells USING (table_name, column_name)
GROUP BY table_name, column_name
