"""Star schema integrity checks: orphaned fact rows, join fan-out and reconciliation across layers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when, year, zeroifnull

from starloom.functions.dates import parse_int_date
from starloom.functions.measures import total, sum_each
from starloom.operators.joins import enrich
from starloom.operators.rows import drop_null_keys, union_all
from starloom.plans.gold import DIMENSIONS, Dimension
from starloom.plans.layers import Layers, Source, open_layers
from starloom.schemas import GOLD_SCHEMAS, SALES
from starloom.session import run_in_parallel
from starloom.sources.staging import materialize


def check_fact_orphans(spark: SparkSession, source: Source) -> DataFrame:
    """Find fact rows without a dimension match; ``missing`` is ``customer``, ``product`` or ``both``."""
    orphans = (
        open_layers(spark, source)
        .linked_fact()
        .filter("NOT (has_customer_key AND has_product_key)")
    )
    missing = (
        when(col("has_product_key"), "customer")
        .when(col("has_customer_key"), "product")
        .otherwise("both")
    )
    return orphans.select(*GOLD_SCHEMAS["fact_sales"].names, missing.alias("missing"))


def _measure_join_fanout(layers: Layers, dimension: Dimension) -> DataFrame:
    duplicate_keys = materialize(
        drop_null_keys(layers.dimension(dimension), [dimension.natural_key])
        .groupBy(col(dimension.natural_key).alias("key"))
        .agg(
            count("*").alias("duplicate_count"),
            F.min(dimension.surrogate_key).alias("first_key"),
        )
        .filter("duplicate_count > 1")
    )
    sales_by_key = (
        enrich(
            layers.silver(SALES),
            duplicate_keys.select("key"),
            {dimension.sales_column: "key"},
            "semi",
        )
        .groupBy(col(dimension.sales_column).alias("key"))
        .agg(count("*").alias("lines"), F.sum("sls_sales").alias("amount"))
    )
    extra_matches = col("duplicate_count") - 1
    return duplicate_keys.join(sales_by_key, "key", "left").select(
        lit(dimension.name).alias("dimension"),
        col("key").cast("string").alias("natural_key"),
        "duplicate_count",
        "first_key",
        zeroifnull("lines").alias("sales_lines"),
        (zeroifnull("lines") * extra_matches).alias("extra_rows"),
        (zeroifnull("amount") * extra_matches).alias("extra_amount"),
    )


def check_dimension_fanout(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate natural keys in the dimensions, with the rows and revenue each adds to the fact table.

    Fan-out is calculated from counts, so the inflated fact table is never built.
    """
    layers = open_layers(spark, source)
    return union_all(
        run_in_parallel(
            spark,
            *(
                partial(_measure_join_fanout, layers, dimension)
                for dimension in DIMENSIONS
            )
        )
    )


def reconcile_layers(spark: SparkSession, source: Source) -> DataFrame:
    """Compare sales row counts and amounts across layers per order year; ``balanced`` means gold matches silver."""
    layers = open_layers(spark, source)
    bronze = layers.bronze(SALES).groupBy(
        year(parse_int_date("sls_order_dt")).alias("order_year")
    )
    silver = layers.silver(SALES).groupBy(year("sls_order_dt").alias("order_year"))
    gold = layers.weighted_fact("customer_id", "product_number").groupBy(
        year("order_date").alias("order_year")
    )
    linked_amount = expr(
        "if(customer_id IS NOT NULL AND product_number IS NOT NULL, sales_amount, NULL)"
    )
    layer_totals = [
        bronze.agg(
            count("*").alias("bronze_rows"), total("sls_sales").alias("bronze_amount")
        ),
        silver.agg(
            count("*").alias("silver_rows"), total("sls_sales").alias("silver_amount")
        ),
        gold.agg(
            total("lines").alias("gold_rows"),
            total("sales_amount").alias("gold_amount"),
            total(linked_amount).alias("linked_amount"),
        ),
    ]
    count_cols = ["bronze_rows", "silver_rows", "gold_rows"]
    amount_cols = ["bronze_amount", "silver_amount", "gold_amount", "linked_amount"]
    return (
        union_all(layer_totals)
        .groupBy("order_year")
        .agg(*sum_each(*count_cols, *amount_cols))
        .selectExpr(
            "*", "gold_rows = silver_rows AND gold_amount = silver_amount AS balanced"
        )
    )
