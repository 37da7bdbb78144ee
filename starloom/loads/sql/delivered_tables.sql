-- For a WITH clause: the six raw tables as the delivered CSV lines fill them.
accepted AS MATERIALIZED ($accepted_fields),
crm_cust_info (cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date) AS (
    SELECT try(f[1]::BIGINT), f[2], f[3], f[4], f[5], f[6], try(f[7]::DATE)
    FROM accepted WHERE extract_name = 'cust_info'
),
crm_prd_info (prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt) AS (
    SELECT try(f[1]::BIGINT), f[2], f[3], try(f[4]::INT), f[5], try(f[6]::TIMESTAMP), try(f[7]::TIMESTAMP)
    FROM accepted WHERE extract_name = 'prd_info'
),
crm_sales_details AS ($ingest_sales_csv),
erp_cust_az12 (cid, bdate, gen) AS (
    SELECT f[1], try(f[2]::DATE), f[3] FROM accepted WHERE extract_name = 'cust_az12'
),
erp_loc_a101 (cid, cntry) AS (SELECT f[1], f[2] FROM accepted WHERE extract_name = 'loc_a101'),
erp_px_cat_g1v2 (id, cat, subcat, maintenance) AS (
    SELECT f[1], f[2], f[3], f[4] FROM accepted WHERE extract_name = 'px_cat_g1v2'
)
