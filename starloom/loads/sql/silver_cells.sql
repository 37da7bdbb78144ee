-- Every value of the six silver tables, as text, with the table's place in the load.
SELECT 1 AS step, 'silver_customers' AS job_name, *
FROM (SELECT COLUMNS(*)::TEXT FROM ($silver_customers)) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 2, 'silver_products', *
FROM (SELECT COLUMNS(*)::TEXT FROM ($silver_products)) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 3, 'silver_sales', *
FROM (SELECT COLUMNS(*)::TEXT FROM ($silver_sales)) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 4, 'silver_demographics', *
FROM (SELECT COLUMNS(*)::TEXT FROM ($silver_demographics)) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 5, 'silver_locations', *
FROM (SELECT COLUMNS(*)::TEXT FROM ($silver_locations)) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 6, 'silver_categories', *
FROM ($silver_categories) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
