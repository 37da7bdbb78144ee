-- The sales lines whose unit cost differs between the present and the next product extract.
WITH
    before AS (SELECT DISTINCT sls_prd_key, sls_order_dt, prd_cost::BIGINT AS old FROM ($sales_at_product_version)),
    after AS (
        WITH crm_prd_info AS (FROM crm_prd_info_next) SELECT *, prd_cost::BIGINT AS new FROM ($sales_at_product_version)
    )
SELECT
    sls_prd_key AS product_number,
    date_trunc('month', sls_order_dt)::DATE AS order_month,
    count(*) FILTER (old IS NULL) AS lines_gained,
    count(*) FILTER (new IS NULL) AS lines_lost,
    count(old + new) AS lines_changed,
    coalesce(sum(sls_quantity * old), 0)::BIGINT AS old_cost_amount,
    coalesce(sum(sls_quantity * new), 0)::BIGINT AS new_cost_amount,
    coalesce(sum(sls_quantity * (old - new)), 0)::BIGINT AS margin_change
FROM after JOIN before USING (sls_prd_key, sls_order_dt)
WHERE old IS DISTINCT FROM new
GROUP BY ALL
