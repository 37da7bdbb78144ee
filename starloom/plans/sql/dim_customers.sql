-- Customers merged with both ERP tables and numbered without gaps.
WITH
    crm AS ($silver_customers),
    demographics (cst_key, birthdate, erp_gender) AS ($silver_demographics),
    locations (cst_key, country) AS ($silver_locations)
SELECT row_number() OVER (ORDER BY customer_id, country NULLS FIRST, gender, birthdate NULLS FIRST) AS customer_key, *
FROM (
    SELECT
        cst_id, cst_key, cst_firstname, cst_lastname, country, cst_marital_status,
        coalesce(nullif(cst_gndr, 'n/a'), erp_gender, 'n/a'), birthdate, cst_create_date
    FROM crm LEFT JOIN demographics USING (cst_key) LEFT JOIN locations USING (cst_key)
) AS merged (
    customer_id, customer_number, first_name, last_name, country, marital_status, gender, birthdate, create_date
)
