-- The share of the raw sales lines in each class of each trait.
WITH
    sizes AS (
        SELECT
            regexp_replace(regexp_replace(regexp_replace(
                COLUMNS(['sls_ord_num', 'sls_prd_key']), '[A-Z]+', 'A', 'g'), '[a-z]+', 'a', 'g'), '[0-9]+', '9', 'g'),
            (sls_cust_id IS NOT NULL)::TEXT,
            [
                (sign(n) * 2 ** floor(log2(greatest(abs(n), 1))))::BIGINT::TEXT
                FOR n IN [shipped - ordered, sls_sales, sls_quantity, sls_price]::BIGINT[]
            ]
        FROM ($sales_before_and_after)
    ),
    classes AS (
        SELECT
            unnest([
                'order_number_shape', 'product_number_shape', 'buyer_given',
                'days_to_ship', 'amount', 'quantity', 'price'
            ]) AS trait,
            coalesce(unnest([order_shape, product_shape, buyer] || numbers), 'null') AS class
        FROM sizes AS named (order_shape, product_shape, buyer, numbers)
    )
SELECT trait, class, count(*) / (SELECT count(*) FROM crm_sales_details) AS share FROM classes GROUP BY trait, class
