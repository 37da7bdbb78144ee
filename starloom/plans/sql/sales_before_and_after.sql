-- Each raw sales line beside its cleaned dates, amount and price.
SELECT
    *,
    if(sls_order_dt BETWEEN 1e7 AND 1e8 - 1, try_strptime(sls_order_dt::TEXT, '%Y%m%d'), NULL)::DATE AS ordered,
    if(sls_ship_dt BETWEEN 1e7 AND 1e8 - 1, try_strptime(sls_ship_dt::TEXT, '%Y%m%d'), NULL)::DATE AS shipped,
    if(sls_due_dt BETWEEN 1e7 AND 1e8 - 1, try_strptime(sls_due_dt::TEXT, '%Y%m%d'), NULL)::DATE AS due,
    if(coalesce(sls_sales, 0) <= 0 OR sls_sales <> expected_amount, expected_amount, sls_sales) AS amount,
    if(sls_price <= 0 OR sls_quantity IS NULL, implied_price, sls_price) AS price
FROM (
    SELECT
        *,
        sls_quantity * abs(sls_price::BIGINT) AS expected_amount,
        sls_sales::BIGINT // nullif(sls_quantity, 0) AS implied_price
    FROM crm_sales_details
)
