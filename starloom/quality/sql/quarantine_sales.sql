-- Sales lines with missing prices derived, and the tests that each fails.
WITH
    lines AS (
        SELECT
            sls_ord_num, sls_prd_key, sls_cust_id, ordered AS sls_order_dt, shipped AS sls_ship_dt, due AS sls_due_dt,
            amount AS sls_sales, sls_quantity, if(raw.sls_price > 0, raw.sls_price, implied_price) AS sls_price
        FROM ($sales_before_and_after) AS raw
    ),
    tested AS (
        SELECT
            *,
            concat_ws(
                ',',
                if(sls_ord_num IS NULL, 'no_order_number', NULL),
                if(sls_order_dt IS NULL, 'no_order_date', NULL),
                if(sls_order_dt > sls_ship_dt, 'shipped_early', NULL),
                if(sls_quantity > 0 AND sls_price > 0 AND sls_sales = sls_quantity * sls_price, NULL, 'bad_amount'),
                if(sls_cust_id IN (SELECT cst_id FROM crm_cust_info), NULL, 'unknown_customer'),
                if(sls_prd_key IN (SELECT prd_key FROM ($silver_products)), NULL, 'unknown_product')
            ) AS reasons
        FROM lines
    )
SELECT *, if(reasons = '', 'trusted', 'quarantine') AS destination FROM tested
