"""Key quality checks for the star schema: join key formats, functional dependencies and surrogate key drift."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, shiftright, when

from starloom.functions.measures import sum_each
from starloom.functions.text import text_pattern
from starloom.operators.checks import distinct_values, measure_dependency
from starloom.operators.rows import prepend_labels, union_all
from starloom.plans.gold import CUSTOMER, build_dim_customers
from starloom.plans.layers import Source, open_layers
from starloom.plans.silver import clean_customers
from starloom.quality.master_data import union_bronze_and_silver
from starloom.quality.rules import FUNCTIONAL_DEPENDENCIES, JOIN_KEYS
from starloom.schemas import DEMOGRAPHICS, LOCATIONS, NEXT_CUSTOMERS, SALES
from starloom.session import run_in_parallel


def profile_key_formats(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the format patterns of each join key, such as ``AA-9999``, before and after cleaning.

    Joins match keys exactly, so a format found on only one side of a join in silver indicates a
    prefix, separator or padding that no cleansing rule removes yet.
    """
    layers = open_layers(spark, source)
    # Every distinct value is held in memory with its table and layer, so encode them as one integer until the end.
    origin_id = col("table") * 2 + (col("layer") == "silver").cast("int")
    key_values = union_all(
        prepend_labels(
            union_bronze_and_silver(layers, table, [key]).toDF("layer", "value"),
            table=index,
        )
        for index, (table, key) in enumerate(JOIN_KEYS.items())
    ).select(origin_id.alias("origin"), "value")
    format_stats = (
        distinct_values(key_values, key_values.columns)
        .groupBy("origin", text_pattern("value").alias("format"))
        .agg(
            *sum_each("row_count"),
            count("value").alias("distinct_count"),
            F.min("value").alias("example")
        )
    )
    table_index = shiftright("origin", 1)
    return format_stats.select(
        lit(["bronze", "silver"])[col("origin") % 2].alias("layer"),
        lit(list(JOIN_KEYS))[table_index].alias("table_name"),
        lit(list(JOIN_KEYS.values()))[table_index].alias("column_name"),
        "*",
    ).drop("origin")


def check_column_dependencies(spark: SparkSession, source: Source) -> DataFrame:
    """Count functional dependency violations in silver, such as an order number with multiple customers.

    Duplicate keys with consistent values only need deduplication; those with conflicting values need review.
    """
    layers = open_layers(spark, source)
    dependency_stats = union_all(
        prepend_labels(
            measure_dependency(layers.silver(table), key, dependent),
            table_name=table,
            key=key,
            dependent=dependent,
        )
        for table, key, dependent in FUNCTIONAL_DEPENDENCIES
    )
    return dependency_stats.withColumn("passed", col("conflicting_keys") == 0)


def customer_key_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize customers and their sales by how a full load of the next extract would affect their surrogate key.

    A single new low id shifts all subsequent keys, invalidating every export and cache that stores them.
    ``outcome`` is ``kept``, ``shifted``, ``removed`` or ``added``. Customers with multiple dimension
    rows are compared on their lowest key.
    """
    layers = open_layers(spark, source)
    source_dfs = (
        clean_customers(layers.bronze(NEXT_CUSTOMERS)),
        layers.silver(DEMOGRAPHICS),
        layers.silver(LOCATIONS),
    )
    old_dim, new_dim = run_in_parallel(
        spark,
        partial(layers.dimension, CUSTOMER),
        partial(build_dim_customers, *source_dfs),
    )
    customer_dfs = [
        old_dim.selectExpr("customer_id", "customer_key AS old_key"),
        new_dim.selectExpr("customer_id", "customer_key AS new_key"),
        layers.silver(SALES).selectExpr(
            "sls_cust_id AS customer_id",
            "1 AS sales_lines",
            "sls_sales AS sales_amount",
        ),
    ]
    old_key = F.min("old_key")
    new_key = F.min("new_key")
    outcome = (
        when(old_key == new_key, "kept")
        .when(old_key != new_key, "shifted")
        .when(old_key.isNotNull(), "removed")
        .when(new_key.isNotNull(), "added")
    )
    sales_aggs = sum_each("sales_lines", "sales_amount")
    return (
        union_all(customer_dfs)
        .groupBy("customer_id")
        .agg(outcome.alias("outcome"), *sales_aggs)
        .filter("outcome IS NOT NULL")
        .groupBy("outcome")
        .agg(count("*").alias("customers"), *sales_aggs)
    )
