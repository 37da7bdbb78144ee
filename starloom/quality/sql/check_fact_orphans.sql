-- Fact rows without a customer or a product.
SELECT
    *,
    CASE WHEN product_key IS NOT NULL THEN 'customer' WHEN customer_key IS NOT NULL THEN 'product' ELSE 'both' END
        AS missing
FROM ($fact_sales)
WHERE product_key + customer_key IS NULL
