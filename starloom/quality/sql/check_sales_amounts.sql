-- Unsound combinations of amount, quantity and price.
SELECT
    layer,
    row_number() OVER (
        PARTITION BY layer ORDER BY sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST
    ) AS position,
    sls_sales, sls_quantity, sls_price,
    count(*) AS row_count
FROM (
    SELECT 'bronze' AS layer, sls_sales, sls_quantity, sls_price FROM crm_sales_details
    UNION ALL
    SELECT 'silver', sls_sales, sls_quantity, sls_price FROM ($silver_sales)
)
WHERE (sls_quantity > 0 AND sls_price > 0 AND sls_sales = sls_quantity::HUGEINT * sls_price) IS NOT TRUE
GROUP BY layer, sls_sales, sls_quantity, sls_price
