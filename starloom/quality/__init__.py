"""Data quality checks for the warehouse: two suites that count violations, and queries that list them."""
