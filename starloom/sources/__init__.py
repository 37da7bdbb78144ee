"""Readers and writers for Parquet inputs, CSV extracts, staging and the warehouse."""
