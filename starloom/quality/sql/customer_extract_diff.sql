-- What the next customer extract changes in silver.
WITH
    old AS ($silver_customers),
    new AS ($next_silver_customers),
    cells AS (
        FROM (
            SELECT 'old' AS side, cst_id, COLUMNS(* EXCLUDE cst_id)::TEXT FROM old
            UNION ALL
            SELECT 'new', cst_id, COLUMNS(* EXCLUDE cst_id)::TEXT FROM new
        ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (side, cst_id))))
    )
SELECT cst_id, 'update' AS change, column_name, was.value AS old_value, now.value AS new_value
FROM (FROM cells WHERE side = 'old') AS was JOIN (FROM cells WHERE side = 'new') AS now USING (cst_id, column_name)
WHERE was.value IS DISTINCT FROM now.value
UNION ALL SELECT cst_id, 'insert', NULL, NULL, NULL FROM new ANTI JOIN old USING (cst_id)
UNION ALL SELECT cst_id, 'delete', NULL, NULL, NULL FROM old ANTI JOIN new USING (cst_id)
