-- The ten best-selling products of each country.
SELECT
    country,
    row_number() OVER (PARTITION BY country ORDER BY sales_amount DESC, product_key)::INT AS position,
    * EXCLUDE (country),
    sales_amount / nullif(sum(sales_amount) OVER (PARTITION BY country), 0) AS country_share
FROM (
    SELECT
        country, product_key, product_number, product_name,
        coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount,
        coalesce(sum(quantity), 0)::BIGINT AS quantity
    FROM ($star_lines)
    WHERE product_key IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 10
