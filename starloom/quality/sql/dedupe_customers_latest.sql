-- Each customer's newest raw record, compared with the oldest.
WITH ranked AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY cst_id) AS records,
        rank() OVER (
            PARTITION BY cst_id
            ORDER BY
                cst_create_date NULLS FIRST, cst_key NULLS FIRST, cst_firstname NULLS FIRST,
                cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST
        ) AS age_rank
    FROM crm_cust_info
    WHERE cst_id IS NOT NULL
)
SELECT * EXCLUDE (age_rank), age_rank > 1 AS differs_from_earliest
FROM ranked
QUALIFY row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST, age_rank) = 1
