-- The monthly summary built afresh after the next delivery, compared with the one before it.
WITH
    old AS (WITH sales AS ($silver_sales) FROM ($monthly_summary)),
    new AS (WITH sales AS ($merge_sales_orders) FROM ($monthly_summary))
SELECT *, true AS changed FROM (FROM new EXCEPT FROM old)
UNION ALL
SELECT *, false FROM (FROM new INTERSECT FROM old)
