-- Each customer's cleaned details per period in which they stayed the same.
WITH
    states AS (
        SELECT DISTINCT ON (cst_id, cst_create_date)
            cst_id AS customer_id,
            cst_create_date AS valid_from,
            [
                cst_key, trim(cst_firstname, ' '), trim(cst_lastname, ' '),
                coalesce(MAP {'S': 'Single', 'M': 'Married'}[upper(trim(cst_marital_status, ' '))], 'n/a'),
                coalesce(MAP {'F': 'Female', 'M': 'Male'}[upper(trim(cst_gndr, ' '))], 'n/a')
            ] AS details
        FROM crm_cust_info
        WHERE cst_id IS NOT NULL
        ORDER BY
            cst_key NULLS FIRST, cst_firstname NULLS FIRST, cst_lastname NULLS FIRST,
            cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST
    ),
    changes AS (
        SELECT *, lag(details) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST) AS earlier
        FROM states
        QUALIFY details IS DISTINCT FROM earlier
    )
SELECT
    customer_id,
    (row_number() OVER timeline)::INT AS version,
    details[1] AS customer_number, details[2] AS first_name, details[3] AS last_name,
    details[4] AS marital_status, details[5] AS gender,
    valid_from,
    lead(valid_from) OVER timeline - 1 AS valid_to,
    CASE WHEN earlier IS NOT NULL THEN concat_ws(
        ',',
        if(details[1] IS DISTINCT FROM earlier[1], 'customer_number', NULL),
        if(details[2] IS DISTINCT FROM earlier[2], 'first_name', NULL),
        if(details[3] IS DISTINCT FROM earlier[3], 'last_name', NULL),
        if(details[4] IS DISTINCT FROM earlier[4], 'marital_status', NULL),
        if(details[5] IS DISTINCT FROM earlier[5], 'gender', NULL)
    ) END AS changed_columns
FROM changes
WINDOW timeline AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
