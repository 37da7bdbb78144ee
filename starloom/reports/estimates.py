"""Approximate reports based on sketches, which need a single pass and shuffle only fixed-size summaries."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    map_from_arrays,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
    year,
)

from starloom.functions.dates import month_start
from starloom.operators.rows import drop_null_keys, union_all
from starloom.operators.sketches import estimate_frequent_values
from starloom.plans.layers import Source, open_layers, get_output_warehouse
from starloom.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SILVER_SCHEMAS,
)

MONTHLY_SKETCHES = "gold.monthly_sales_sketches"

# Log2 of the sketch sizes. Both give a standard error of about 0.8%.
HLL_LOG_SIZE = 14
THETA_LOG_SIZE = 14

ORDER_VALUE_PERCENTILES = (25, 50, 75, 90, 99)
# A KLL sketch of this size has a rank error below 0.1% of the order count.
KLL_SIZE = 4096

# Minimum estimated share for a key to be reported, set safely between 0.5% and 1%.
HEAVY_HITTER_SHARE = 0.0075

# Star schema joins: name -> ((left table, join key), (right table, join key)).
STAR_JOINS = {
    "demographics": ((CUSTOMERS, "cst_key"), (DEMOGRAPHICS, "cid")),
    "locations": ((CUSTOMERS, "cst_key"), (LOCATIONS, "cid")),
    "categories": ((PRODUCTS, "cat_id"), (CATEGORIES, "id")),
    "products": ((SALES, "sls_prd_key"), (PRODUCTS, "prd_key")),
    "customers": ((SALES, "sls_cust_id"), (CUSTOMERS, "cst_id")),
}


def _hash_key(column: str) -> Column:
    """Hash non-null values. Sketches would otherwise ignore empty strings, which are valid keys."""
    return when(isnotnull(column), xxhash64(column))


def build_monthly_sketches(sales: DataFrame) -> DataFrame:
    """Compute the line count and HyperLogLog sketches of buyers and orders for each order month."""
    return (
        drop_null_keys(sales, ["sls_order_dt"])
        .groupBy(month_start("sls_order_dt").alias("order_month"))
        .agg(
            count("*").alias("lines"),
            hll_sketch_agg(_hash_key("sls_cust_id"), HLL_LOG_SIZE).alias("buyers"),
            hll_sketch_agg(_hash_key("sls_ord_num"), HLL_LOG_SIZE).alias("orders"),
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the monthly sketches into monthly, yearly and overall estimates."""
    periods = "stack(3, 'month', order_month, 'year', trunc(order_month, 'year'), 'all', NULL) AS (grain, period_start)"
    return (
        sketches.selectExpr("*", periods)
        .groupBy("grain", "period_start")
        .agg(
            F.sum("lines").alias("lines"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in ("buyers", "orders")
            ),
        )
    )


def approx_buyers(spark: SparkSession, source: Source) -> DataFrame:
    """Store the monthly sketches and use them to estimate distinct buyers and orders for every period."""
    sketches = build_monthly_sketches(open_layers(spark, source).silver(SALES))
    return roll_up_sketches(
        get_output_warehouse(spark, source).full_refresh(sketches, MONTHLY_SKETCHES)
    )


def approx_order_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quartiles and upper percentiles of order value, by the year of each order's earliest order date."""
    orders = (
        drop_null_keys(open_layers(spark, source).silver(SALES), ["sls_ord_num"])
        .groupBy("sls_ord_num")
        .agg(
            year(F.min("sls_order_dt")).alias("order_year"),
            F.sum("sls_sales").alias("value"),
        )
        .filter("value IS NOT NULL")
    )
    probabilities = [percentile / 100 for percentile in ORDER_VALUE_PERCENTILES]
    # Unlike percentile_approx, which converts to double, the KLL sketch preserves full 64-bit precision.
    quantiles = kll_sketch_get_quantile_bigint(
        kll_sketch_agg_bigint("value", KLL_SIZE), lit(probabilities)
    )
    by_percentile = map_from_arrays(lit(list(ORDER_VALUE_PERCENTILES)), quantiles)
    return (
        orders.groupBy("order_year")
        .agg(count("*").alias("orders"), by_percentile.alias("estimates"))
        .select("*", explode("estimates").alias("percentile", "order_value"))
        .select("order_year", "percentile", "orders", "order_value")
    )


def approx_heavy_sales_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find skewed join keys: customers and products that account for at least 1% of sales lines."""
    lines = open_layers(spark, source).bronze(SALES)
    return union_all(
        estimate_frequent_values(lines, column, ceil(1 / HEAVY_HITTER_SHARE))
        .filter(col("estimated_rows") >= col("total_rows") * HEAVY_HITTER_SHARE)
        .select(
            lit(column).alias("column_name"),
            col("value").cast("string").alias("key_value"),
            col("estimated_rows").alias("estimated_lines"),
            col("total_rows").alias("total_lines"),
        )
        for column in ("sls_cust_id", "sls_prd_key")
    )


def approx_key_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate key cardinality per side and key overlap for each star schema join, without running the joins."""
    layers = open_layers(spark, source)
    join_keys = [
        (join_name, side, table, column)
        for join_name, join_sides in STAR_JOINS.items()
        for side, (table, column) in zip(("left", "right"), join_sides, strict=True)
    ]

    def build_key_sketches(table: str) -> DataFrame:
        summaries = [
            struct(
                lit(join_name).alias("join_name"),
                lit(side).alias("side"),
                count(column).alias("rows"),
                theta_sketch_agg(_hash_key(column), THETA_LOG_SIZE).alias("sketch"),
            )
            for join_name, side, key_table, column in join_keys
            if key_table == table
        ]
        return (
            layers.silver(table)
            .agg(array(*summaries).alias("summaries"))
            .select(inline("summaries"))
        )

    def get_summary(side: str) -> Column:
        return first(
            when(col("side") == side, struct("rows", "sketch")), ignorenulls=True
        ).alias(side)

    sides = (
        union_all(map(build_key_sketches, SILVER_SCHEMAS))
        .groupBy("join_name")
        .agg(get_summary("left"), get_summary("right"))
    )
    left_keys = theta_sketch_estimate("left.sketch")
    right_keys = theta_sketch_estimate("right.sketch")
    shared_keys = theta_sketch_estimate(
        theta_intersection("left.sketch", "right.sketch")
    )
    return sides.select(
        "join_name",
        col("left.rows").alias("left_rows"),
        col("right.rows").alias("right_rows"),
        left_keys.alias("left_keys"),
        right_keys.alias("right_keys"),
        least(shared_keys, left_keys, right_keys).alias("shared_keys"),
    )
