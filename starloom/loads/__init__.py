"""Jobs that write to the warehouse: full loads of each layer, incremental merges and audit logging."""
