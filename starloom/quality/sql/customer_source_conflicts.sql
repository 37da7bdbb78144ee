-- Customers with more than one known value of an attribute.
WITH
    customers AS ($silver_customers),
    demographics AS ($silver_demographics),
    claims (cst_id, attribute, value) AS (
        SELECT cst_id, 'gender', cst_gndr FROM customers
        UNION SELECT cst_id, 'gender', gen FROM customers JOIN demographics ON cid = cst_key
        UNION SELECT cst_id, 'birthdate', bdate::TEXT FROM customers JOIN demographics ON cid = cst_key
        UNION SELECT cst_id, 'country', cntry FROM customers JOIN ($silver_locations) ON cid = cst_key
    )
SELECT
    cst_id AS customer_id,
    attribute,
    count(*)::INT AS value_count,
    string_agg(value, '|' ORDER BY value) AS known_values,
    if(attribute = 'gender', nullif(cst_gndr, 'n/a'), NULL) AS crm_value
FROM claims JOIN customers USING (cst_id)
WHERE value <> 'n/a'
GROUP BY ALL
HAVING count(*) > 1
