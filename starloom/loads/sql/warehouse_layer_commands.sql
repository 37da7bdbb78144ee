-- The sizes of both layers after bronze is reloaded from the delivery, after silver follows, and after a reset.
WITH
    first_silver (table_name, row_count, nulls) AS ($silver_sizes),
    new_bronze (table_name, row_count, nulls) AS (WITH $delivered_tables FROM ($bronze_sizes)),
    new_silver (table_name, row_count, nulls) AS (WITH $delivered_tables FROM ($silver_sizes))
SELECT command, layer, table_name, row_count, coalesce(nulls, 0)::BIGINT AS null_cells
FROM (
    SELECT unnest(['bronze', 'silver']) AS command, 'bronze' AS layer, * FROM new_bronze
    UNION ALL
    SELECT 'bronze', 'silver', * FROM first_silver
    UNION ALL
    SELECT 'silver', 'silver', * FROM new_silver
    UNION ALL
    SELECT 'reset', unnest(['bronze', 'silver']), table_name, 0, 0 FROM first_silver
)
