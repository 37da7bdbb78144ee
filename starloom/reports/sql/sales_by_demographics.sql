-- Sales by age at purchase, gender and marital status, split by product line.
SELECT
    CASE
        WHEN (birthdate <= order_date) IS NOT TRUE THEN 'n/a'
        WHEN age < 30 THEN 'under 30'
        WHEN age < 45 THEN '30-44'
        WHEN age < 60 THEN '45-59'
        ELSE '60+'
    END AS age_band,
    gender,
    marital_status,
    count(DISTINCT customer_key) AS customers,
    sum(amount)::BIGINT AS sales_amount,
    sum(if(product_line = 'Mountain', amount, 0))::BIGINT AS mountain_sales,
    sum(if(product_line = 'Road', amount, 0))::BIGINT AS road_sales,
    sum(if(product_line = 'Touring', amount, 0))::BIGINT AS touring_sales,
    sum(if(product_line = 'Other Sales', amount, 0))::BIGINT AS other_sales,
    sum(if(product_line <> 'n/a', 0, amount))::BIGINT AS unknown_sales
FROM (
    SELECT
        *,
        coalesce(sales_amount, 0) AS amount,
        (strftime(order_date, '%Y%m%d')::INT - strftime(birthdate, '%Y%m%d')::INT) // 10000 AS age
    FROM ($star_lines)
)
WHERE customer_key IS NOT NULL
GROUP BY ALL
