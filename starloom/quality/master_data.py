"""Data quality checks for the customer, product and category tables, most covering both bronze and silver."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_compact,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from starloom.functions.columns import is_distinct_from
from starloom.functions.dates import truncate_to_date
from starloom.functions.text import UNKNOWN, null_if_placeholder
from starloom.operators.changes import diff_snapshots
from starloom.operators.checks import (
    check_order,
    check_range,
    check_trimmed,
    distinct_values,
    find_duplicate_keys,
)
from starloom.operators.dedupe import surviving_record
from starloom.operators.intervals import close_intervals
from starloom.operators.joins import enrich
from starloom.operators.ordering import running_totals
from starloom.operators.rows import (
    drop_null_keys,
    prepend_labels,
    sort_report,
    union_all,
)
from starloom.plans.layers import Layers, Source, open_layers
from starloom.plans.silver import clean_customers
from starloom.quality.rules import (
    BUSINESS_KEYS,
    CODED_COLUMNS,
    EARLIEST_BIRTHDATE,
    TRIMMED_COLUMNS,
)
from starloom.schemas import (
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    NEXT_CUSTOMERS,
    PRODUCTS,
)


def union_bronze_and_silver(
    layers: Layers, table: str, columns: Sequence[str]
) -> DataFrame:
    """Union the given columns of a table's bronze and silver rows, labelled with a ``layer`` column."""
    dfs_by_layer = {"bronze": layers.bronze(table), "silver": layers.silver(table)}
    return union_all(
        prepend_labels(df.select(*columns), layer=layer)
        for layer, df in dfs_by_layer.items()
    )


def check_source_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find null and duplicate business keys. Normalising ERP ids can introduce duplicates not present in bronze."""
    layers = open_layers(spark, source)
    keys = union_all(
        union_bronze_and_silver(layers, table, [key]).selectExpr(
            "layer", f"'{table}' AS table_name", f"string({key}) AS key_value"
        )
        for table, key in BUSINESS_KEYS.items()
    )
    return find_duplicate_keys(keys, keys.columns, flag_null=True)


def check_outer_spaces(spark: SparkSession, source: Source) -> DataFrame:
    """Find names and category labels with leading or trailing spaces, with a row count per value."""
    layers = open_layers(spark, source)
    values = union_all(
        union_bronze_and_silver(layers, table, columns)
        .unpivot("layer", columns, "column_name", "value")
        .withColumn("table_name", lit(table))
        for table, columns in TRIMMED_COLUMNS.values()
    )
    return distinct_values(
        check_trimmed(values, ["value"]),
        ["layer", "table_name", "column_name", "value"],
    )


def profile_code_values(spark: SparkSession, source: Source) -> DataFrame:
    """List each coded column's sorted distinct values and row counts, to show how well they are standardised."""
    layers = open_layers(spark, source)
    group_cols = ["layer", "profile"]
    order_cols = ["value", "second_value"]
    values = union_all(
        prepend_labels(
            union_bronze_and_silver(layers, table, columns).toDF(
                "layer", *order_cols[: len(columns)]
            ),
            profile=profile,
        )
        for profile, (table, columns) in CODED_COLUMNS.items()
    )
    ranked = running_totals(
        distinct_values(values, [*group_cols, *order_cols]),
        group_cols,
        order_cols,
        {"position": lit(1)},
    )
    return sort_report(
        ranked.select(*group_cols, "position", *order_cols, "row_count"),
        [*group_cols, "position"],
    )


def check_product_costs(spark: SparkSession, source: Source) -> DataFrame:
    """Find product versions with a negative or null cost."""
    versions = union_bronze_and_silver(
        open_layers(spark, source), PRODUCTS, ["prd_id", "prd_key", "prd_cost"]
    )
    return check_range(versions, "prd_cost", low=0, flag_null=True)


def check_product_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Find silver product versions that start after they end because the next version starts on the same day."""
    return check_order(
        open_layers(spark, source).silver(PRODUCTS), "prd_start_dt", ["prd_end_dt"]
    )


def check_source_end_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Find and classify mismatches between source product end dates and those derived during cleaning.

    Silver discards the source end dates. This report tells the CRM owners which records to correct.
    """
    raw_products = open_layers(spark, source).bronze(PRODUCTS)
    versions = raw_products.withColumn(
        "source_end_dt", truncate_to_date("prd_end_dt")
    ).drop("prd_end_dt")
    end_dates = close_intervals(
        versions, ["prd_key"], "prd_start_dt", "rebuilt_end_dt"
    ).select(
        "prd_id",
        "prd_key",
        truncate_to_date("prd_start_dt"),
        "source_end_dt",
        "rebuilt_end_dt",
    )
    source_end = col("source_end_dt")
    rebuilt_end = col("rebuilt_end_dt")
    finding = (
        when(source_end < col("prd_start_dt"), "ends_before_start")
        .when(source_end.isNull(), "left_open")
        .when(rebuilt_end.isNull(), "no_successor")
        .when(source_end > rebuilt_end, "overlap")
        .otherwise("gap")
    )
    return end_dates.filter(is_distinct_from(source_end, rebuilt_end)).withColumn(
        "finding", finding
    )


def check_birthdates(spark: SparkSession, source: Source) -> DataFrame:
    """Find out-of-range birth dates, labelled ``too_old`` or ``future``, with a row count per date."""
    layers = open_layers(spark, source)
    invalid_dates = check_range(
        union_bronze_and_silver(layers, DEMOGRAPHICS, ["bdate"]),
        "bdate",
        EARLIEST_BIRTHDATE,
        layers.as_of.date(),
    )
    reason = when(col("bdate") < EARLIEST_BIRTHDATE, "too_old").otherwise("future")
    return distinct_values(
        invalid_dates.withColumn("reason", reason), ["layer", "bdate", "reason"]
    )


def crm_erp_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Find customer numbers that do not have exactly one row in the CRM and in each ERP table."""
    layers = open_layers(spark, source)
    keys_by_origin = {
        "crm_rows": layers.silver(CUSTOMERS).select("cst_key"),
        "demographic_rows": layers.silver(DEMOGRAPHICS).select("cid"),
        "location_rows": layers.silver(LOCATIONS).select("cid"),
    }
    all_keys = union_all(
        prepend_labels(df.toDF("customer_number"), origin=name)
        for name, df in keys_by_origin.items()
    )
    counts = (
        drop_null_keys(all_keys, ["customer_number"])
        .groupBy("customer_number")
        .agg(*(count_if(col("origin") == name).alias(name) for name in keys_by_origin))
    )
    status = (
        when(col("crm_rows") == 0, "erp_only")
        .when(greatest("demographic_rows", "location_rows") == 0, "crm_only")
        .when(greatest(*keys_by_origin) > 1, "repeated")
        .when(least(*keys_by_origin) == 0, "partial")
    )
    return counts.withColumn("status", status).filter("status IS NOT NULL")


def customer_source_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find customers with conflicting gender, birth date or country values in the source systems.

    ERP values are deduplicated before the join to avoid fan-out. The inner join drops placeholder
    ids that are missing from the CRM before any values are collected into lists.
    """
    layers = open_layers(spark, source)
    erp_values = (
        union_all([layers.silver(DEMOGRAPHICS), layers.silver(LOCATIONS)])
        .selectExpr(
            "cid", "gen AS gender", "string(bdate) AS birthdate", "cntry AS country"
        )
        .unpivot("cid", None, "attribute", "value")
        .filter(col("value") != UNKNOWN)
        .distinct()
    )
    customers = layers.silver(CUSTOMERS).select("cst_id", "cst_key", "cst_gndr")
    crm_value = when(col("attribute") == "gender", null_if_placeholder("cst_gndr"))
    return (
        enrich(customers, erp_values, {"cst_key": "cid"}, "inner")
        .withColumn("crm_value", crm_value)
        .filter(is_distinct_from("value", "crm_value"))
        .groupBy("cst_id", "attribute", "crm_value")
        .agg(
            array_compact(array_append(collect_list("value"), col("crm_value"))).alias(
                "claims"
            )
        )
        .filter("size(claims) > 1")
        .selectExpr(
            "cst_id AS customer_id",
            "attribute",
            "size(claims) AS value_count",
            "array_join(sort_array(claims), '|') AS known_values",
            "crm_value",
        )
    )


def dedupe_customers_latest(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's latest raw record and whether it differs from the earliest, which silver keeps."""
    raw_customers = drop_null_keys(
        open_layers(spark, source).bronze(CUSTOMERS), ["cst_id"]
    )
    attribute_cols = [column for column in raw_customers.columns if column != "cst_id"]
    return (
        raw_customers.groupBy("cst_id")
        .agg(
            surviving_record(attribute_cols, "cst_create_date", "last").alias("newest"),
            surviving_record(attribute_cols, "cst_create_date", "first").alias(
                "oldest"
            ),
            count("*").alias("records"),
        )
        .select(
            "cst_id",
            "newest.*",
            "records",
            is_distinct_from("newest", "oldest").alias("differs_from_earliest"),
        )
    )


def customer_extract_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Return the inserts, updates and deletes that loading the next customer extract would apply to silver."""
    layers = open_layers(spark, source)
    return diff_snapshots(
        layers.silver(CUSTOMERS),
        clean_customers(layers.bronze(NEXT_CUSTOMERS)),
        "cst_id",
    )
