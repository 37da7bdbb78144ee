-- The keyed customers after the next extract is merged in.
WITH
    old AS ($silver_customers),
    new AS ($next_silver_customers),
    merged AS (
        SELECT *, 'inserted' AS status FROM new ANTI JOIN old USING (cst_id)
        UNION ALL SELECT *, 'absent' FROM old ANTI JOIN new USING (cst_id)
        UNION ALL SELECT *, 'unchanged' FROM (FROM new INTERSECT FROM old)
        UNION ALL SELECT *, 'updated' FROM (FROM new EXCEPT FROM old) SEMI JOIN old USING (cst_id)
    )
SELECT row_number() OVER (ORDER BY status = 'inserted', cst_id) AS customer_key, * FROM merged
