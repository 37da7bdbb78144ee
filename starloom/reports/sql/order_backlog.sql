-- For each day on which a line is ordered, shipped or becomes overdue, the lines that span it.
WITH
    lines AS (
        SELECT sls_order_dt AS ordered, sls_ship_dt AS shipped, sls_due_dt AS due, coalesce(sls_sales, 0) AS amount
        FROM ($silver_sales)
        WHERE sls_order_dt <= sls_ship_dt
    ),
    days AS (
        SELECT ordered AS date FROM lines
        UNION SELECT shipped FROM lines
        UNION SELECT greatest(due, ordered) FROM lines WHERE due < shipped
    )
SELECT
    date,
    count(*) FILTER (ordered = date) AS lines_ordered,
    count(*) FILTER (shipped = date) AS lines_shipped,
    count(*) FILTER (shipped > date) AS open_lines,
    sum(if(shipped > date, amount, 0))::BIGINT AS open_amount,
    count(*) FILTER (shipped > date AND due <= date) AS overdue_lines,
    sum(if(shipped > date AND due <= date, amount, 0))::BIGINT AS overdue_amount
FROM days JOIN lines ON date BETWEEN ordered AND shipped
GROUP BY date
