-- The periods in which a product's commonest monthly price stayed the same.
WITH
    usual AS (
        SELECT sls_prd_key AS product_number, date_trunc('month', sls_order_dt)::DATE AS valid_from, sls_price AS price
        FROM ($silver_sales)
        WHERE sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL AND sls_price > 0
        GROUP BY 1, 2, 3
        QUALIFY row_number() OVER (PARTITION BY product_number, valid_from ORDER BY count(*) DESC, price) = 1
    ),
    changes AS (
        FROM usual QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_number ORDER BY valid_from)
    )
SELECT
    product_number, (row_number() OVER history)::INT AS version, price, valid_from,
    lead(valid_from) OVER history - 1 AS valid_to,
    (price - lag(price) OVER history) / lag(price) OVER history AS change_ratio
FROM changes
WINDOW history AS (PARTITION BY product_number ORDER BY valid_from)
