-- Sales lines with the product version whose period holds their order date.
SELECT
    sls_ord_num, sls_prd_key, sls_order_dt, sls_quantity, sls_sales, prd_id, prd_start_dt, prd_cost,
    sls_sales - sls_quantity::BIGINT * prd_cost AS margin
FROM (SELECT *, row_number() OVER () AS line FROM ($silver_sales))
LEFT JOIN ($silver_products)
    ON prd_key = sls_prd_key
    AND sls_order_dt BETWEEN coalesce(prd_start_dt, '-infinity') AND coalesce(prd_end_dt, 'infinity')
QUALIFY row_number() OVER (
    PARTITION BY line ORDER BY prd_start_dt DESC NULLS LAST, prd_id DESC NULLS LAST, prd_cost DESC NULLS LAST
) = 1
