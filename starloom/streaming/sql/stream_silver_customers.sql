-- The cleaned customers with their number of raw records.
FROM ($silver_customers) JOIN (SELECT cst_id, count(*) AS records FROM crm_cust_info GROUP BY ALL) USING (cst_id)
