"""Queries that return the silver and gold tables."""

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.gold import CUSTOMER, PRODUCT
from starloom.plans.layers import Source, open_layers
from starloom.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS, SALES


def silver_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the earliest CRM record for each customer id, with names trimmed and codes mapped to labels."""
    return open_layers(spark, source).silver(CUSTOMERS)


def silver_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return product versions with category id, product number, cost and recomputed validity period."""
    return open_layers(spark, source).silver(PRODUCTS)


def silver_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales lines with parsed dates and repaired amounts and prices."""
    return open_layers(spark, source).silver(SALES)


def silver_demographics(spark: SparkSession, source: Source) -> DataFrame:
    """Return ERP birth dates and genders, keyed by CRM customer number."""
    return open_layers(spark, source).silver(DEMOGRAPHICS)


def silver_locations(spark: SparkSession, source: Source) -> DataFrame:
    """Return ERP countries, keyed by CRM customer number, with a load timestamp."""
    return open_layers(spark, source).silver(LOCATIONS)


def dim_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers enriched with ERP attributes, with surrogate keys 1 to N ordered by customer id."""
    return open_layers(spark, source).dimension(CUSTOMER)


def dim_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return current products with categories and surrogate keys 1 to N ordered by start date and product number."""
    return open_layers(spark, source).dimension(PRODUCT)


def fact_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return cleaned sales lines with their product and customer surrogate keys."""
    return open_layers(spark, source).fact_sales()
