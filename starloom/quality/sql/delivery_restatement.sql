-- What the next delivery adds to and takes from each month, by cause.
WITH
    new AS (
        WITH crm_sales_details AS (FROM crm_sales_details_next WHERE sls_ord_num IS NOT NULL) FROM ($order_months)
    ),
    old AS (FROM ($order_months) SEMI JOIN new USING (sls_ord_num))
SELECT
    coalesce(new.order_month, old.order_month) AS order_month,
    CASE
        WHEN new.lines IS NULL THEN 'moved_out'
        WHEN old.lines IS NOT NULL THEN 'corrected'
        WHEN new.sls_ord_num IN (SELECT sls_ord_num FROM old) THEN 'moved_in'
        ELSE 'new'
    END AS cause,
    count(*) AS orders,
    sum(coalesce(new.lines, 0) - coalesce(old.lines, 0))::BIGINT AS lines_change,
    sum(coalesce(new.quantity, 0) - coalesce(old.quantity, 0))::BIGINT AS quantity_change,
    sum(coalesce(new.amount, 0) - coalesce(old.amount, 0))::BIGINT AS amount_change
FROM new FULL JOIN old ON new.sls_ord_num = old.sls_ord_num AND new.order_month IS NOT DISTINCT FROM old.order_month
WHERE [new.lines, new.quantity, new.amount] IS DISTINCT FROM [old.lines, old.quantity, old.amount]
GROUP BY 1, 2
