-- The next customer extract, cleaned like the current one.
WITH crm_cust_info AS (FROM crm_cust_info_next)
FROM ($silver_customers)
