-- The cleaned sales after the next delivery has replaced its orders.
WITH delivered AS (
    WITH crm_sales_details AS (FROM crm_sales_details_next WHERE sls_ord_num IS NOT NULL) FROM ($silver_sales)
)
FROM ($silver_sales) ANTI JOIN delivered USING (sls_ord_num)
UNION ALL
FROM delivered
