-- The fact after the next delivery has replaced its orders.
WITH delivered AS (
    WITH crm_sales_details AS (FROM crm_sales_details_next WHERE sls_ord_num IS NOT NULL) FROM ($fact_sales)
)
FROM ($fact_sales) ANTI JOIN delivered USING (order_number)
UNION ALL
FROM delivered
