-- Each step of a silver-and-gold batch that was stopped in its third step and then resumed.
WITH
    jobs (job_name, step) AS (
        FROM unnest([
            'silver_customers', 'silver_products', 'silver_sales', 'silver_demographics', 'silver_locations',
            'silver_categories', 'dim_customers', 'dim_products', 'fact_sales'
        ]) WITH ORDINALITY
    ),
    cells AS (SELECT job_name, column_name, value FROM ($silver_cells) UNION ALL FROM ($star_cells))
SELECT
    step::INT AS step,
    job_name,
    if(step < 3, 1, 2) AS finished_in_run,
    if(step = 3, 2, 1) AS attempts,
    count(column_name) // greatest(count(DISTINCT column_name), 1) AS row_count,
    count(column_name) - count(value) AS null_cells
FROM jobs LEFT JOIN cells USING (job_name)
GROUP BY step, job_name
