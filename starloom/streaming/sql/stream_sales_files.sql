-- The delivery's loadable sales lines, cleaned, with their place.
WITH crm_sales_details AS ($delivered_sales)
SELECT
    file_id, line_no, sls_ord_num, sls_prd_key, sls_cust_id,
    ordered AS sls_order_dt, shipped AS sls_ship_dt, due AS sls_due_dt,
    amount AS sls_sales, sls_quantity, price AS sls_price
FROM ($sales_before_and_after)
