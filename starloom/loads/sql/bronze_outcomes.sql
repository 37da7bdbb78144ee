-- What becomes of each filled bronze table when the delivery is loaded with a limit of 1% bad lines.
WITH
    old (step, old_rows) AS (
        SELECT 1, count(*) FROM crm_cust_info UNION ALL SELECT 2, count(*) FROM crm_prd_info
        UNION ALL SELECT 3, count(*) FROM crm_sales_details UNION ALL SELECT 4, count(*) FROM erp_cust_az12
        UNION ALL SELECT 5, count(*) FROM erp_loc_a101 UNION ALL SELECT 6, count(*) FROM erp_px_cat_g1v2
    ),
    extracts AS (
        SELECT step, table_name, count(line_no) AS lines, count(reason) AS rejected
        FROM (FROM ($bronze_columns) WHERE place = 1) LEFT JOIN ($judged_lines) USING (extract_name)
        GROUP BY ALL
    ),
    steps AS (SELECT *, min(if(rejected * 100 > lines, step, 7)) OVER () AS failing FROM extracts JOIN old USING (step))
SELECT
    step,
    table_name,
    CASE WHEN step < failing THEN 'loaded' WHEN step = failing THEN 'failed' ELSE 'skipped' END AS status,
    if(step <= failing, lines, NULL) AS data_lines,
    if(step <= failing, rejected, NULL) AS lines_rejected,
    CASE WHEN step < failing THEN lines - rejected WHEN step > failing THEN old_rows END AS rows_stored
FROM steps
