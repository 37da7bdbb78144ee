"""Completeness checks beyond row-level validation: missing orders, missing history and pending restatements."""

from functools import partial
from string import digits

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    length,
    lit,
    rtrim,
    substr,
    when,
)

from starloom.functions.measures import total, sum_each
from starloom.operators.joins import enrich
from starloom.operators.rows import drop_null_keys, prepend_labels, union_all
from starloom.operators.sequences import find_sequence_gaps
from starloom.plans.gold import CUSTOMER, DIMENSIONS, PRODUCT, Dimension
from starloom.plans.layers import Layers, Source, open_layers
from starloom.plans.silver import clean_sales
from starloom.plans.summaries import with_order_month
from starloom.schemas import CUSTOMERS, NEXT_SALES, PRODUCTS, SALES
from starloom.session import run_in_parallel
from starloom.sources.staging import materialize

# The silver table, key column and date column used to find each dimension member's earliest record.
FIRST_RECORD_SOURCES = {
    CUSTOMER: (CUSTOMERS, "cst_id", "cst_create_date"),
    PRODUCT: (PRODUCTS, "prd_key", "prd_start_dt"),
}


def check_order_number_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find gaps in each order number sequence, which may indicate orders that were never ingested.

    An order number's trailing digits are its counter and the prefix is its series, matched exactly.
    A number with no counter, or with a counter of more than 38 digits excluding leading zeros, cannot
    be parsed. It is reported in a separate row as ``unreadable_number``.
    """
    series = rtrim("sls_ord_num", lit(digits))
    counter = substr("sls_ord_num", length(series) + 1).try_cast("decimal(38)")
    sales = drop_null_keys(open_layers(spark, source).silver(SALES), ["sls_ord_num"])
    order_numbers = sales.select(
        "sls_ord_num", series.alias("series"), counter.alias("counter")
    )
    gaps = find_sequence_gaps(order_numbers, ["series"], "counter")
    unparseable_df = (
        order_numbers.filter("counter IS NULL")
        .selectExpr("series", "sls_ord_num AS unreadable_number")
        .distinct()
    )
    return union_all(
        [
            gaps.withColumn("missing_orders", expr("last_missing - first_missing + 1")),
            unparseable_df,
        ]
    )


def _find_sales_before_first_record(layers: Layers, dimension: Dimension) -> DataFrame:
    table, key_column, date_column = FIRST_RECORD_SOURCES[dimension]
    first_record_date = when(
        count(date_column) == count("*"), F.min(date_column)
    ).alias("known_since")
    members = (
        layers.silver(table)
        .groupBy(col(key_column).alias("member"))
        .agg(first_record_date)
    )
    sales = layers.silver(SALES).withColumnRenamed(dimension.sales_column, "member")
    first_sales = sales.groupBy("member").agg(
        F.min("sls_order_dt").alias("first_order_date")
    )
    flagged_members = materialize(
        first_sales.join(members, "member").filter("first_order_date < known_since")
    )
    early_sales = (
        enrich(
            sales,
            flagged_members,
            "member",
            "inner",
            condition=col("sls_order_dt") < col("known_since"),
        )
        .groupBy(
            col("member").cast("string").alias("natural_key"),
            "known_since",
            "first_order_date",
        )
        .agg(count("*").alias("early_lines"), total("sls_sales").alias("early_amount"))
    )
    return prepend_labels(early_sales, dimension=dimension.name)


def check_sales_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Find customers with orders before their creation date and products sold before their first version.

    Either the order date is wrong or the master data is missing early history. Members with a
    null-dated record pass, since their start date is unknown. Each member's earliest order date is
    checked first, and sales lines are then counted only for the members that fail.
    """
    layers = open_layers(spark, source)
    return union_all(
        run_in_parallel(
            spark,
            *(
                partial(_find_sales_before_first_record, layers, dimension)
                for dimension in DIMENSIONS
            ),
        )
    )


def delivery_restatement(spark: SparkSession, source: Source) -> DataFrame:
    """Report how upserting the next sales batch would change each month's totals, by cause.

    ``cause`` is ``new`` for a new order, ``moved_in`` or ``moved_out`` for an order that changes month, or
    ``corrected`` for a change within the month. Orders resent with unchanged totals are excluded.
    """
    layers = open_layers(spark, source)
    incoming_df = materialize(
        drop_null_keys(clean_sales(layers.bronze(NEXT_SALES)), ["sls_ord_num"])
    )
    replaced_df = enrich(
        layers.silver(SALES),
        incoming_df.select("sls_ord_num").distinct(),
        "sls_ord_num",
        "semi",
    )
    sign = col("sign")
    delta_exprs = {
        "lines_change": sign,
        "quantity_change": sign.cast("bigint") * col("sls_quantity"),
        "amount_change": sign * col("sls_sales"),
    }
    order_month_deltas = (
        with_order_month(
            union_all(
                [
                    prepend_labels(replaced_df, sign=-1),
                    prepend_labels(incoming_df, sign=1),
                ]
            )
        )
        .groupBy("sls_ord_num", "order_month")
        .agg(
            bool_or(sign < 0).alias("was_there"),
            bool_or(sign > 0).alias("is_there"),
            *(total(delta).alias(name) for name, delta in delta_exprs.items()),
        )
    )
    # Each window partition holds one row per month for a single order.
    cause = (
        when(~bool_or("was_there").over(Window.partitionBy("sls_ord_num")), "new")
        .when(~col("was_there"), "moved_in")
        .when(~col("is_there"), "moved_out")
        .otherwise("corrected")
    )
    return (
        order_month_deltas.withColumn("cause", cause)
        .filter(" OR ".join(f"{name} != 0" for name in delta_exprs))
        .groupBy("order_month", "cause")
        .agg(count("*").alias("orders"), *sum_each(*delta_exprs))
    )
