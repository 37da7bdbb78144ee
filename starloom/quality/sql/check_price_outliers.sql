-- Lines priced more than three times above or below their product's median.
SELECT *, if(sls_price > median_price, 'high', 'low') AS direction
FROM (
    SELECT
        sls_ord_num, sls_prd_key, sls_order_dt, sls_price,
        count(*) OVER product AS product_lines,
        median(sls_price::DOUBLE) OVER product AS median_price
    FROM ($silver_sales)
    WHERE sls_prd_key IS NOT NULL AND sls_price > 0
    WINDOW product AS (PARTITION BY sls_prd_key)
)
WHERE product_lines >= 5 AND (sls_price > 3 * median_price OR 3 * sls_price < median_price)
