-- The streamed fact equals the one built in batch.
FROM ($fact_sales)
