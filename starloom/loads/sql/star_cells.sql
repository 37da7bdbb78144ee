-- Every value of the three gold tables, as text.
SELECT 'dim_customers' AS table_name, *
FROM (SELECT COLUMNS(*)::TEXT FROM ($dim_customers)) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_products', *
FROM (SELECT COLUMNS(*)::TEXT FROM ($dim_products)) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'fact_sales', *
FROM (SELECT COLUMNS(*)::TEXT FROM ($fact_sales)) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
