-- The bronze sales table that the delivery gives.
SELECT * EXCLUDE (file_id, line_no) FROM ($delivered_sales)
