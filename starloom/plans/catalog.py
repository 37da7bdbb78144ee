"""Data catalog for the star schema: column descriptions, lineage and current profile statistics."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.profiling import profile_columns
from starloom.operators.rows import prepend_labels, sort_report, union_all
from starloom.plans.gold import (
    CUSTOMER_LINEAGE,
    DIMENSIONS,
    PRODUCT_LINEAGE,
    SALES_LINEAGE,
)
from starloom.plans.layers import Source, open_layers
from starloom.schemas import GOLD_SCHEMAS, INT, SILVER_SCHEMAS, TEXT, schema_of
from starloom.sources.tables import create_local_df

COLUMN_DESCRIPTIONS = {
    "customer_key": "Number of the customer row, from 1 by customer id. It may shift with every load.",
    "customer_id": "The CRM's id of the customer. It repeats if the ERP lists the customer more than once.",
    "customer_number": "The number under which the CRM and the ERP both know the customer.",
    "first_name": "First name, without outer spaces.",
    "last_name": "Last name, without outer spaces.",
    "country": "Country of residence; n/a if the ERP leaves it blank and null if the ERP lacks the customer.",
    "marital_status": "Single, Married or n/a.",
    "gender": "Female, Male or n/a. The CRM's value leads and the ERP's fills its gaps.",
    "birthdate": "Date of birth; null if it is unknown or lay after the load date.",
    "create_date": "The day on which the customer's oldest CRM record was made.",
    "product_key": "Number of the product row, from 1 by start date. It may shift with every load.",
    "product_id": "The CRM's id of the product's current version.",
    "product_number": "The number by which sales lines name the product.",
    "product_name": "Name of the product as the CRM spells it.",
    "category_id": "Code of the subcategory, taken from the front of the CRM's product key.",
    "category": "Broad product group; null if the ERP lacks the category code.",
    "subcategory": "Narrow product group; null if the ERP lacks the category code.",
    "maintenance": "Whether products of the subcategory need maintenance.",
    "cost": "Unit cost of the current version in whole units; 0 if it is unknown.",
    "product_line": "Mountain, Road, Touring, Other Sales or n/a.",
    "start_date": "The day on which the current version came into force.",
    "order_number": "The order that the line belongs to. Lines have no key of their own.",
    "order_date": "The day of the order; null if the source names no real day.",
    "shipping_date": "The day of shipping; null if the source names no real day.",
    "due_date": "The day by which the line was due; null if the source names no real day.",
    "sales_amount": "Revenue of the line in whole units, repaired to quantity times price where both are known.",
    "quantity": "Units sold, as delivered.",
    "price": "Unit price in whole units; one of 0 or less is rebuilt from amount and quantity.",
}

_ENTRY_SCHEMA = schema_of(
    table_name=TEXT,
    position=INT,
    column_name=TEXT,
    data_type=TEXT,
    meaning=TEXT,
    silver_source=TEXT,
)


def _get_silver_source(column: str) -> str | None:
    """Return the column's silver source as ``table.column``, or None for surrogate keys."""
    source_col = {**CUSTOMER_LINEAGE, **PRODUCT_LINEAGE, **SALES_LINEAGE}.get(column)
    return next(
        (
            f"{table}.{source_col}"
            for table, schema in SILVER_SCHEMAS.items()
            if source_col in schema.names
        ),
        None,
    )


def data_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per star schema column with its description, lineage and current profile statistics."""
    layers = open_layers(spark, source)
    tables = {
        "fact_sales": layers.fact_sales(),
        **{dimension.table: layers.dimension(dimension) for dimension in DIMENSIONS},
    }
    profiles_df = union_all(
        prepend_labels(profile_columns(df), table_name=table)
        for table, df in tables.items()
    )
    entries = [
        {
            "table_name": table,
            "position": position,
            "column_name": field.name,
            "data_type": field.dataType.simpleString(),
            "meaning": COLUMN_DESCRIPTIONS[field.name],
            "silver_source": _get_silver_source(field.name),
        }
        for table, schema in GOLD_SCHEMAS.items()
        for position, field in enumerate(schema, 1)
    ]
    catalog_df = create_local_df(spark, entries, _ENTRY_SCHEMA).join(
        profiles_df, ["table_name", "column_name"]
    )
    stats_cols = ["row_count", "null_count", "distinct_count", "min_value", "max_value"]
    return sort_report(
        catalog_df.select(*_ENTRY_SCHEMA.names, *stats_cols), ["table_name", "position"]
    )
