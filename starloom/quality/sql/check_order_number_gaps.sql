-- The counters that are missing between the order numbers of each series, and the numbers that have none.
WITH numbers AS (
    SELECT DISTINCT
        sls_ord_num,
        regexp_replace(sls_ord_num, '[0-9]+\z', '') AS series,
        try_cast(regexp_extract(sls_ord_num, '[0-9]+\z') AS DECIMAL(38)) AS counter
    FROM crm_sales_details
    WHERE sls_ord_num IS NOT NULL
)
SELECT series, counter + 1 AS first_missing, upcoming - 1 AS last_missing, upcoming - counter - 1 AS missing_orders
FROM (SELECT *, lead(counter) OVER (PARTITION BY series ORDER BY counter) AS upcoming FROM numbers)
WHERE upcoming - counter > 1
UNION ALL BY NAME
SELECT series, sls_ord_num AS unreadable_number FROM numbers WHERE counter IS NULL
