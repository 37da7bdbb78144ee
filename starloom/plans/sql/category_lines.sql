-- Cleaned sales lines, once per matching product, with its category.
SELECT sales.*, category
FROM ($silver_sales) AS sales LEFT JOIN ($dim_products) ON product_number = sls_prd_key
