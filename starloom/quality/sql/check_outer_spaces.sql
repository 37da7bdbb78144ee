-- Names and labels with outer spaces.
SELECT *, count(*) AS row_count
FROM (
    SELECT layer, table_name, unnest(map_keys(labels)) AS column_name, unnest(map_values(labels)) AS value
    FROM ($master_values)
)
WHERE value LIKE ' %' OR value LIKE '% '
GROUP BY ALL
