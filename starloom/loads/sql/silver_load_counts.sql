-- Rows, nulls and unknown labels of each silver table.
SELECT
    step,
    count(*) // count(DISTINCT column_name) AS rows_written,
    count(*) - count(value) AS null_cells,
    count(*) FILTER (value = 'n/a') AS na_cells,
    'loaded' AS status
FROM ($silver_cells)
GROUP BY step
