"""Data mart tables for dashboards: a date dimension, customer history and a conformed sales fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    dayofmonth,
    dayofyear,
    explode,
    extract,
    isnotnull,
    isnull,
    lit,
    make_date,
    month,
    quarter,
    sequence,
    weekday,
    weekofyear,
    year,
    zeroifnull,
)

from starloom.functions.text import normalize_key
from starloom.operators.dedupe import dedupe
from starloom.operators.intervals import track_changes
from starloom.operators.joins import enrich, tiered_lookup
from starloom.operators.rows import drop_null_keys, project
from starloom.plans.gold import CUSTOMER, CUSTOMER_LINEAGE, FACT_COLUMNS, PRODUCT
from starloom.plans.layers import Layers, Source, open_layers
from starloom.plans.silver import standardize_customers
from starloom.schemas import CUSTOMERS, SALES
from starloom.session import run_in_parallel
from starloom.sources.staging import materialize

# Surrogate key for sales lines with an unknown product or customer. Real keys start at 1.
UNKNOWN_MEMBER = 0

# Maps each line count in the date dimension to the sales date column it is grouped by.
DATE_ROLES = {
    "lines_ordered": "sls_order_dt",
    "lines_shipped": "sls_ship_dt",
    "lines_due": "sls_due_dt",
}


def dim_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return calendar attributes and sales line counts for every day of each year that has a sales date.

    Days without sales are included so that charts show them as gaps instead of skipping them.
    """
    sales_dates = (
        open_layers(spark, source)
        .silver(SALES)
        .unpivot([], list(DATE_ROLES.values()), "role", "date")
    )
    daily_counts = materialize(
        sales_dates.groupBy("date").agg(
            *(
                count_if(col("role") == role).alias(name)
                for name, role in DATE_ROLES.items()
            )
        )
    )
    year_ends = daily_counts.select(
        make_date(year("date"), lit(12), lit(31)).alias("last_day")
    ).distinct()
    day_offsets = year_ends.withColumn(
        "days_left", explode(sequence(lit(0), dayofyear("last_day") - 1))
    )
    calendar = day_offsets.select(date_sub("last_day", "days_left").alias("date")).join(
        daily_counts, "date", "left"
    )
    return calendar.select(
        (year("date") * 10000 + month("date") * 100 + dayofmonth("date")).alias(
            "date_key"
        ),
        "date",
        year("date").alias("year"),
        quarter("date").alias("quarter"),
        month("date").alias("month"),
        extract(lit("yearofweek"), "date").alias("iso_year"),
        weekofyear("date").alias("iso_week"),
        (weekday("date") + 1).alias("iso_weekday"),
        *(zeroifnull(name).alias(name) for name in DATE_ROLES),
    )


def dim_customer_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the SCD Type 2 history of each customer's CRM attributes, with validity periods and what changed.

    Silver keeps only a customer's earliest record, which is version 1 here. Same-day records are deduplicated
    with the same tie-break as in silver. A record that is unchanged after cleaning does not create a version.
    """
    raw_customers = drop_null_keys(
        open_layers(spark, source).bronze(CUSTOMERS), ["cst_id"]
    )
    snapshots = standardize_customers(
        dedupe(raw_customers, ["cst_id", "cst_create_date"], "cst_key")
    )
    column_mapping = {
        name: column
        for name, column in CUSTOMER_LINEAGE.items()
        if column in snapshots.columns
    }
    return track_changes(
        project(snapshots, column_mapping), "customer_id", "create_date"
    )


def _resolve_product_keys(layers: Layers) -> DataFrame:
    """Map each product number in sales to a single ``product_key``, or null if there is no match."""
    products = layers.dimension(PRODUCT)
    exact_keys = products.groupBy(col("product_number").alias("sls_prd_key")).agg(
        F.max("product_key").alias("exact_key")
    )
    normalized_keys = products.groupBy(
        normalize_key("product_number").alias("loose")
    ).agg(F.max("product_key").alias("loose_key"))
    sales_keys = (
        layers.silver(SALES)
        .select("sls_prd_key")
        .distinct()
        .withColumn("loose", normalize_key("sls_prd_key"))
    )
    return materialize(
        enrich(
            enrich(sales_keys, exact_keys, "sls_prd_key"), normalized_keys, "loose"
        ).select(
            "sls_prd_key",
            coalesce("exact_key", "loose_key").alias("product_key"),
            (isnull("exact_key") & isnotnull("loose_key")).alias("product_repaired"),
        )
    )


def _resolve_customer_keys(layers: Layers) -> DataFrame:
    customers = layers.dimension(CUSTOMER).groupBy(
        col("customer_id").alias("sls_cust_id")
    )
    return materialize(customers.agg(F.max("customer_key").alias("customer_key")))


def conformed_fact_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fact table with exactly one row per sales line and no null keys, so totals reconcile with silver.

    A duplicate natural key resolves to its highest surrogate key: the product version with the latest
    start date, or the customer's last row. Product numbers that differ only in padding or case are
    still matched and flagged as ``product_repaired``. Unmatched products and customers get key 0.
    """
    layers = open_layers(spark, source)
    sales = layers.silver(SALES)
    add_product_key, add_customer_key = run_in_parallel(
        spark,
        lambda: tiered_lookup(_resolve_product_keys(layers), "sls_prd_key", sales),
        lambda: tiered_lookup(_resolve_customer_keys(layers), "sls_cust_id", sales),
    )
    enriched_df = sales.transform(add_product_key).transform(add_customer_key)
    fact_df = project(
        enriched_df, {**FACT_COLUMNS, "product_repaired": "product_repaired"}
    )
    return fact_df.fillna(
        {
            "product_key": UNKNOWN_MEMBER,
            "customer_key": UNKNOWN_MEMBER,
            "product_repaired": False,
        }
    )
