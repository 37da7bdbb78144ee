-- Frequent sets of subcategories, grown one member at a time.
WITH RECURSIVE
    items AS MATERIALIZED (
        SELECT DISTINCT basket, cat_id
        FROM ($order_items) JOIN ($silver_products) ON prd_key = item AND prd_end_dt IS NULL
    ),
    baskets (total) AS (SELECT count(DISTINCT basket) FROM items),
    occurrences (basket, members) AS (
        SELECT DISTINCT basket, []::TEXT[] FROM items
        UNION ALL
        SELECT basket, list_append(members, cat_id) AS grown
        FROM occurrences JOIN items USING (basket)
        WHERE len(members) = 0 OR cat_id > members[-1]
        QUALIFY count(*) OVER (PARTITION BY grown) * 500 >= greatest((FROM baskets), 5000)
    )
SELECT
    array_to_string(members, ',') AS category_ids,
    len(members)::INT AS set_size,
    count(*) AS orders,
    count(*) / (FROM baskets) AS support
FROM occurrences
WHERE len(members) > 0
GROUP BY members
