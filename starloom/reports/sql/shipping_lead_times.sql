-- Days from order to shipping per country and year.
SELECT
    country,
    year(order_date)::INT AS order_year,
    count(*) AS lines,
    avg(days) AS mean_days,
    list(days ORDER BY days)[(count(*) * 50 + 99) // 100] AS median_days,
    list(days ORDER BY days)[(count(*) * 95 + 99) // 100] AS p95_days,
    count(*) FILTER (shipping_date > due_date) AS late_lines,
    late_lines / nullif(count(due_date), 0) AS late_share
FROM (SELECT *, (shipping_date - order_date)::INT AS days FROM ($star_lines))
WHERE days >= 0
GROUP BY country, order_year
