-- Every day of the years in which cleaned sales have a date, with the lines ordered, shipped and due on it.
WITH
    sales AS ($silver_sales),
    years AS (SELECT DISTINCT year(unnest([sls_order_dt, sls_ship_dt, sls_due_dt])) AS y FROM sales),
    days AS (
        SELECT make_date(y, 1, 1) + n::INT AS date FROM years, range(366) AS offsets (n) WHERE year(date) = y
    )
SELECT
    strftime(date, '%Y%m%d')::INT AS date_key,
    date,
    year(date)::INT AS year,
    quarter(date)::INT AS quarter,
    month(date)::INT AS month,
    isoyear(date)::INT AS iso_year,
    week(date)::INT AS iso_week,
    isodow(date)::INT AS iso_weekday,
    (SELECT count(*) FROM sales WHERE sls_order_dt = date) AS lines_ordered,
    (SELECT count(*) FROM sales WHERE sls_ship_dt = date) AS lines_shipped,
    (SELECT count(*) FROM sales WHERE sls_due_dt = date) AS lines_due
FROM days
