-- Raw sales dates that are out of range or name no day.
SELECT
    column_name,
    nullif(value, 0) AS raw_value,
    if(value BETWEEN 19000101 AND 20500101, 'not_a_date', 'out_of_range') AS reason,
    count(*) AS row_count
FROM crm_sales_details UNPIVOT (value FOR column_name IN (sls_order_dt, sls_ship_dt, sls_due_dt))
WHERE value NOT BETWEEN 19000101 AND 20500101 OR try_strptime(value::TEXT, '%Y%m%d') IS NULL
GROUP BY ALL
