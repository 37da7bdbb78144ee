-- The oldest record of each customer id, with trimmed names and readable codes.
SELECT
    cst_id,
    cst_key,
    trim(cst_firstname, ' ') AS cst_firstname,
    trim(cst_lastname, ' ') AS cst_lastname,
    coalesce(MAP {'S': 'Single', 'M': 'Married'}[upper(trim(cst_marital_status, ' '))], 'n/a') AS cst_marital_status,
    coalesce(MAP {'F': 'Female', 'M': 'Male'}[upper(trim(cst_gndr, ' '))], 'n/a') AS cst_gndr,
    cst_create_date
FROM (
    SELECT DISTINCT ON (cst_id) *
    FROM crm_cust_info
    WHERE cst_id IS NOT NULL
    ORDER BY
        cst_id, cst_create_date NULLS FIRST, cst_key NULLS FIRST, cst_firstname NULLS FIRST,
        cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST
)
