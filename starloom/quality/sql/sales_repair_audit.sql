-- What cleaning changed in each month's sales lines.
SELECT
    date_trunc('month', ordered)::DATE AS order_month,
    count(*) AS lines,
    count(sls_order_dt) + count(sls_ship_dt) + count(sls_due_dt) - count(ordered) - count(shipped) - count(due)
        AS dates_nulled,
    count(amount) FILTER (sls_sales IS NULL) AS amounts_filled,
    count(*) FILTER (amount <> sls_sales) AS amounts_changed,
    count(sls_sales) FILTER (amount IS NULL) AS amounts_lost,
    count(*) FILTER (price <> sls_price) AS prices_changed,
    count(sls_price) FILTER (price IS NULL) AS prices_lost,
    coalesce(sum(sls_sales), 0)::BIGINT AS raw_amount,
    coalesce(sum(amount), 0)::BIGINT AS clean_amount
FROM ($sales_before_and_after)
GROUP BY ALL
