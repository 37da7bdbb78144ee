-- The sorted values of the coded columns.
SELECT
    layer,
    profile,
    row_number() OVER (PARTITION BY layer, profile ORDER BY value NULLS FIRST, second_value NULLS FIRST) AS position,
    value,
    second_value,
    count(*) AS row_count
FROM ($master_values)
GROUP BY layer, profile, value, second_value
