-- Cleaned lines that were shipped before they were ordered.
FROM ($silver_sales) WHERE sls_ship_dt < sls_order_dt
