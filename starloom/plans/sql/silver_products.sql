-- Product versions with their key split and their end date rebuilt.
SELECT
    raw.prd_id,
    replace(raw.prd_key[:5], '-', '_') AS cat_id,
    raw.prd_key[7:] AS prd_key,
    raw.prd_nm,
    coalesce(raw.prd_cost, 0) AS prd_cost,
    coalesce(
        MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other Sales', 'T': 'Touring'}[upper(trim(raw.prd_line, ' '))], 'n/a'
    ) AS prd_line,
    raw.prd_start_dt::DATE AS prd_start_dt,
    lead(raw.prd_start_dt::DATE) OVER versions - 1 AS prd_end_dt
FROM crm_prd_info AS raw
WINDOW versions AS (
    PARTITION BY raw.prd_key
    ORDER BY
        raw.prd_start_dt NULLS FIRST, raw.prd_id NULLS FIRST, raw.prd_nm NULLS FIRST,
        raw.prd_cost NULLS FIRST, raw.prd_line NULLS FIRST
)
