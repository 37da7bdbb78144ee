-- Counts and a profile of each bronze column that the delivery gives.
WITH cells AS (
    SELECT
        table_name, declared.column_name, data_type, line_no, reason,
        if(reason IS NULL, nullif(fields[place], ''), NULL) AS field,
        CASE
            WHEN data_type = 'VARCHAR' THEN field
            WHEN data_type IN ('INTEGER', 'BIGINT') THEN try_cast(field AS BIGINT)::TEXT
            ELSE try_cast(field AS TIMESTAMP)::TEXT
        END AS value
    FROM ($bronze_columns) AS declared LEFT JOIN ($judged_lines) USING (extract_name)
)
SELECT
    table_name,
    column_name,
    count(line_no) - count(reason) AS rows_loaded,
    count(reason) AS lines_rejected,
    rows_loaded - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    coalesce(sum(length(value)) FILTER (data_type = 'VARCHAR'), 0)::BIGINT AS total_length
FROM cells
GROUP BY table_name, column_name
