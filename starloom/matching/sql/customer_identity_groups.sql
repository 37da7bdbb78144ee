-- Customer ids grouped by the transitive closure of shared customer numbers.
WITH RECURSIVE
    numbers AS (
        SELECT DISTINCT
            cst_id, translate(trim(cst_key, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS number
        FROM crm_cust_info
        WHERE cst_id IS NOT NULL
    ),
    links AS MATERIALIZED (
        SELECT a.cst_id AS reached, b.cst_id AS next
        FROM numbers AS a JOIN numbers AS b USING (number)
        WHERE number <> ''
    ),
    closure (customer_id, reached) AS (
        SELECT cst_id, cst_id FROM numbers
        UNION
        SELECT customer_id, next FROM closure JOIN links USING (reached)
    )
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size FROM closure GROUP BY ALL
