-- Customer numbers that do not match one to one across the three tables.
SELECT
    customer_number,
    count(*) FILTER (origin = 'crm') AS crm_rows,
    count(*) FILTER (origin = 'demographics') AS demographic_rows,
    count(*) FILTER (origin = 'locations') AS location_rows,
    CASE
        WHEN crm_rows = 0 THEN 'erp_only'
        WHEN crm_rows = count(*) THEN 'crm_only'
        WHEN count(*) > count(DISTINCT origin) THEN 'repeated'
        ELSE 'partial'
    END AS status
FROM (
    SELECT cst_key, 'crm' FROM ($silver_customers)
    UNION ALL SELECT cid, 'demographics' FROM ($silver_demographics)
    UNION ALL SELECT cid, 'locations' FROM ($silver_locations)
) AS mentions (customer_number, origin)
WHERE customer_number IS NOT NULL
GROUP BY customer_number
HAVING NOT (crm_rows = 1 AND demographic_rows = 1 AND location_rows = 1)
