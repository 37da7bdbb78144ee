-- The delivery's loadable sales lines, typed, with their place.
SELECT
    file_id, line_no, f[1] AS sls_ord_num, f[2] AS sls_prd_key, try(f[3]::BIGINT) AS sls_cust_id,
    try(f[4]::INT) AS sls_order_dt, try(f[5]::INT) AS sls_ship_dt, try(f[6]::INT) AS sls_due_dt,
    try(f[7]::INT) AS sls_sales, try(f[8]::INT) AS sls_quantity, try(f[9]::INT) AS sls_price
FROM ($accepted_fields)
WHERE extract_name = 'sales_details'
