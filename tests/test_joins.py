"""Test lookup join semantics and skew handling."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when, xxhash64

from starloom.operators.joins import (
    enrich,
    flag_key_exists,
    lookup_key,
    find_orphans,
    salted_lookup,
    weighted_lookup,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    collect_multiset,
    create_df,
    largest_partition_share,
    get_physical_plan,
    settings,
    collect_tuples,
)

ORDERS = [(1, "a"), (2, "a"), (3, "b"), (4, "A"), (5, "a "), (6, None), (7, "")]
PRICES = [("a", 10), ("b", 20), ("b", 21), ("", 30), (None, 40), ("z", 50)]
MATCHED = [(1, "a", 10), (2, "a", 10), (3, "b", 20), (3, "b", 21), (7, "", 30)]
UNMATCHED = [(4, "A", None), (5, "a ", None), (6, None, None)]

# Adaptive query execution (AQE) thresholds, scaled down for a few hundred kilobytes of data.
LOW_SKEW_THRESHOLD_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


@pytest.fixture
def orders(spark):
    return create_df(spark, ORDERS, "id int, item string")


@pytest.fixture
def prices(spark):
    return create_df(spark, PRICES, "name string, price int")


def test_enrich_matches_keys_exactly_and_fans_out_on_duplicates(orders, prices):
    assert collect_multiset(enrich(orders, prices, {"item": "name"})) == Counter(
        MATCHED + UNMATCHED
    )
    assert collect_multiset(
        enrich(orders, prices, {"item": "name"}, "anti")
    ) == Counter(row[:2] for row in UNMATCHED)


def test_null_safe_join_is_opt_in(orders, prices):
    matched_df = enrich(orders, prices, {"item": "name"}, "inner", match_nulls=True)
    assert collect_multiset(matched_df) == Counter([*MATCHED, (6, None, 40)])


def test_lookup_key_replaces_natural_key(orders, prices):
    result_df = lookup_key(orders, prices, {"item": "name"}, "price")
    assert collect_multiset(result_df) == Counter(
        (order_id, price) for order_id, _, price in MATCHED + UNMATCHED
    )


def test_salting_preserves_join_results(spark, orders, prices):
    with settings(spark, LARGE_DATA_SETTINGS):
        salted_df = orders.transform(
            salted_lookup(prices, {"item": "name"}, hot_rows=1)
        )
        assert collect_multiset(salted_df) == Counter(MATCHED + UNMATCHED)


@pytest.mark.parametrize("columns", [["item"], ["item", "price"]])
@pytest.mark.parametrize("copies", [1, 3])
def test_lookup_weights_equal_join_row_counts(spark, orders, columns, copies):
    lookup_df = create_df(spark, PRICES * copies, "item string, price int").select(
        *columns
    )
    weighted_df = orders.withColumn("rows", lit(1)).transform(
        weighted_lookup(lookup_df, "item", ["rows"])
    )
    join_counts = Counter(
        row[: 1 + len(columns)] for row in MATCHED * copies + UNMATCHED
    )
    assert collect_multiset(weighted_df.select("id", *columns, "rows")) == Counter(
        (*row, count) for row, count in join_counts.items()
    )


def test_weighted_lookup_avoids_fan_out_when_both_sides_are_skewed(spark):
    df = spark.range(200_000).selectExpr("'hot' AS key", "2 AS amount")
    weighted_df = df.transform(
        weighted_lookup(df.selectExpr("key", "'same' AS label"), "key", ["amount"])
    )
    assert collect_tuples(weighted_df.selectExpr("count(*)", "sum(amount)")) == [
        (200_000, 2 * 200_000**2)
    ]


def test_flag_key_exists_does_not_duplicate_rows(orders, prices):
    flags_df = flag_key_exists(orders, prices, {"item": "name"}, "known").select(
        "id", "known"
    )
    assert sorted(collect_tuples(flags_df)) == [
        (order_id, order_id in (1, 2, 3, 7)) for order_id, _ in ORDERS
    ]


def test_orphan_missing_from_both_dimensions_is_reported_once(spark):
    fact_df = create_df(spark, [(1, 1), (1, 9), (None, 1), (9, None)], "a int, b int")
    dimensions = {
        key: create_df(spark, [(1,), (1,), (None,)], f"{key} int") for key in ("a", "b")
    }
    expected = [(1, 9, True, False), (None, 1, False, True), (9, None, False, False)]
    assert collect_multiset(find_orphans(fact_df, dimensions)) == Counter(expected)


def test_aqe_splits_skewed_join_between_aggregations(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 500)
    df = spark.range(0, 60_000, 1, 16).select(
        key.alias("key"), xxhash64("id").alias("value")
    )
    lookup_df = (
        spark.range(500).groupBy(col("id").alias("key")).agg(F.max("id").alias("limit"))
    )
    with settings(spark, {**LARGE_DATA_SETTINGS, **LOW_SKEW_THRESHOLD_SETTINGS}):
        summary_df = (
            enrich(df, lookup_df, "key")
            .groupBy("key")
            .agg(F.max(greatest("value", "limit")))
        )
        assert len(summary_df.collect()) == 500
        assert "skew=true" in get_physical_plan(summary_df)


def test_salting_spreads_hot_lookup_key_across_partitions(spark):
    lookup_df = spark.range(0, 9000, 1, 32).select(
        when(col("id") < 6000, -1).otherwise(col("id")).alias("key")
    )
    df = (
        spark.range(-1, 9000)
        .withColumnRenamed("id", "key")
        .filter("key = -1 OR key >= 6000")
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        joined_df = df.transform(
            salted_lookup(
                lookup_df.withColumn("copy", lit("same")), "key", hot_rows=1000
            )
        )
        assert joined_df.count() == 9000
        assert largest_partition_share(joined_df) < 0.4
