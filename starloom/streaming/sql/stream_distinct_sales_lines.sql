-- The distinct raw sales lines, cleaned.
WITH distinct_lines AS (SELECT DISTINCT * FROM crm_sales_details)
FROM (WITH crm_sales_details AS (FROM distinct_lines) FROM ($silver_sales))
