-- Null and repeated business keys.
SELECT layer, table_name, key_value, count(*) AS row_count
FROM ($master_values)
GROUP BY ALL
HAVING key_value IS NULL OR row_count > 1
