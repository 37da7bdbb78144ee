"""Silver layer: one cleansing plan per raw table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame

from starloom.functions.amounts import repair_amount, repair_price
from starloom.functions.columns import fill_default
from starloom.functions.dates import null_future_dates, parse_int_date, truncate_to_date
from starloom.functions.text import (
    decode_codes,
    split_composite_key,
    standardize_values,
    strip_prefix,
    strip_separator,
    trim_text,
)
from starloom.operators.dedupe import Keep, dedupe
from starloom.operators.intervals import close_intervals
from starloom.operators.rows import drop_null_keys, add_load_timestamp
from starloom.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SILVER_SCHEMAS,
)

# Mappings from source system codes to analyst-facing labels.
MARITAL_STATUSES = {"S": "Single", "M": "Married"}
CRM_GENDERS = {"F": "Female", "M": "Male"}
ERP_GENDERS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}

# Prefix and separator that the ERP adds to CRM customer numbers.
ERP_ID_PREFIX = "NAS"
ERP_ID_SEPARATOR = "-"

SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
SALES_MEASURES = ("sls_sales", "sls_quantity", "sls_price")


def standardize_customers(customers: DataFrame) -> DataFrame:
    """Trim customer names and map codes to labels; other columns pass through unchanged."""
    return customers.withColumns(
        {
            "cst_firstname": trim_text("cst_firstname"),
            "cst_lastname": trim_text("cst_lastname"),
            "cst_marital_status": decode_codes("cst_marital_status", MARITAL_STATUSES),
            "cst_gndr": decode_codes("cst_gndr", CRM_GENDERS),
        }
    )


def clean_customers(raw: DataFrame, keep: Keep = "first") -> DataFrame:
    """Deduplicate and standardize customers, keeping the earliest record per id (the latest if ``keep="last"``)."""
    return standardize_customers(
        dedupe(drop_null_keys(raw, ["cst_id"]), ["cst_id"], "cst_create_date", keep)
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Clean each product version, splitting its composite key and recomputing its validity period.

    Source end dates are unreliable, so each end date is derived from the start date of the next
    version with the same composite key.
    """
    category_id, product_number = split_composite_key("prd_key")
    versions = close_intervals(raw, ["prd_key"], "prd_start_dt", "prd_end_dt")
    return versions.withColumns(
        {
            "cat_id": category_id,
            "prd_key": product_number,
            "prd_cost": fill_default("prd_cost", 0),
            "prd_line": decode_codes("prd_line", PRODUCT_LINES),
            "prd_start_dt": truncate_to_date("prd_start_dt"),
        }
    ).select(*SILVER_SCHEMAS[PRODUCTS].names)


def build_sales_cleaning_exprs(fill_missing_prices: bool = False) -> dict[str, Column]:
    """Map each sales column that needs cleaning to an expression over the raw columns."""
    return {
        **{column: parse_int_date(column) for column in SALES_DATES},
        "sls_sales": repair_amount(*SALES_MEASURES),
        "sls_price": repair_price(*SALES_MEASURES, fill_null=fill_missing_prices),
    }


def clean_sales(raw: DataFrame, fill_missing_prices: bool = False) -> DataFrame:
    """Parse sales dates and repair amounts and prices. Requires no shuffle and supports streaming."""
    return raw.withColumns(build_sales_cleaning_exprs(fill_missing_prices))


def clean_demographics(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Convert ERP ids to CRM customer numbers, set future birth dates to null and standardize gender."""
    return raw.withColumns(
        {
            "cid": strip_prefix("cid", ERP_ID_PREFIX),
            "bdate": null_future_dates("bdate", as_of),
            "gen": decode_codes("gen", ERP_GENDERS),
        }
    )


def clean_locations(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Convert ERP ids to CRM customer numbers, standardize country names and add a load timestamp."""
    cleaned_df = raw.withColumns(
        {
            "cid": strip_separator("cid", ERP_ID_SEPARATOR),
            "cntry": standardize_values("cntry", COUNTRY_ALIASES),
        }
    )
    return add_load_timestamp(cleaned_df, as_of)


def clean_categories(raw: DataFrame) -> DataFrame:
    """Pass category values through unchanged so the quality checks can still detect their issues."""
    return raw.select(*SILVER_SCHEMAS[CATEGORIES].names)


def clean_table(table: str, raw: DataFrame, as_of: datetime) -> DataFrame:
    """Apply the cleansing plan for ``table`` and return its silver rows."""
    cleaners = {
        CUSTOMERS: clean_customers,
        PRODUCTS: clean_products,
        SALES: clean_sales,
        CATEGORIES: clean_categories,
    }
    as_of_cleaners = {DEMOGRAPHICS: clean_demographics, LOCATIONS: clean_locations}
    return (
        as_of_cleaners[table](raw, as_of)
        if table in as_of_cleaners
        else cleaners[table](raw)
    )
