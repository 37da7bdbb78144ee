-- The population stability index of each trait between the loaded sales and the next delivery.
WITH
    usual AS ($sales_class_shares),
    delivered AS (WITH crm_sales_details AS (FROM crm_sales_details_next) FROM ($sales_class_shares)),
    classes AS (
        SELECT
            trait, class, coalesce(usual.share, 0) AS usual_share, coalesce(delivered.share, 0) AS delivered_share,
            greatest(usual_share, 0.0001) AS p, greatest(delivered_share, 0.0001) AS q
        FROM usual FULL JOIN delivered USING (trait, class)
    )
SELECT
    trait,
    sum((q - p) * ln(q / p)) OVER (PARTITION BY trait) AS stability_index,
    stability_index >= 0.2 AS drifted,
    class,
    usual_share,
    delivered_share
FROM classes
QUALIFY row_number() OVER (PARTITION BY trait ORDER BY abs(delivered_share - usual_share) DESC, class DESC) = 1
