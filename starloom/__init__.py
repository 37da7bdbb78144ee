"""Starloom builds a validated star schema from messy CRM and ERP extracts using Spark."""
