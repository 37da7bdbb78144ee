"""Test validity intervals and as-of joins against pure Python reference implementations."""

from collections import Counter
from datetime import date, datetime, timedelta
from itertools import pairwise
from random import Random

import pytest

from starloom.operators.intervals import as_of_join, close_intervals, current_versions
from starloom.plans.silver import clean_products
from starloom.schemas import BRONZE_SCHEMAS, PRODUCTS
from tests.support import (
    LARGE_DATA_SETTINGS,
    collect_multiset,
    create_df,
    largest_partition_share,
    nulls_first,
    get_physical_plan,
    settings,
    collect_tuples,
)


def test_product_intervals_are_rebuilt_per_composite_key(spark):
    # Input ID, composite key and start time, then the expected category, product number and end date.
    versions = [
        (1, "AA-BB-X1", datetime(2020, 1, 1), "AA_BB", "X1", date(2020, 2, 29)),
        (2, "AA-BB-X1", datetime(2020, 3, 1, 8), "AA_BB", "X1", None),
        (3, "AA-BB-X2", datetime(2021, 1, 1), "AA_BB", "X2", date(2020, 12, 31)),
        (4, "AA-BB-X2", datetime(2021, 1, 1), "AA_BB", "X2", None),
        (5, "CC-DD-X1", datetime(2019, 1, 1), "CC_DD", "X1", None),
        (6, "AA-BB-X3", None, "AA_BB", "X3", None),
        (7, "AA-BB-X3", None, "AA_BB", "X3", date(2021, 12, 31)),
        (8, "AA-BB-X3", datetime(2022, 1, 1), "AA_BB", "X3", None),
        (9, "AB", None, "AB", "", None),
    ]
    raw_rows = [
        (product_id, key, None, None, None, start, datetime(1999, 1, 1))
        for product_id, key, start, *_ in versions
    ]
    cleaned_df = clean_products(create_df(spark, raw_rows, BRONZE_SCHEMAS[PRODUCTS]))
    intervals_df = cleaned_df.select("prd_id", "cat_id", "prd_key", "prd_end_dt")
    assert sorted(collect_tuples(intervals_df)) == [
        (row[0], *row[3:]) for row in versions
    ]
    assert sorted(
        row[0] for row in collect_tuples(current_versions(cleaned_df, "prd_end_dt"))
    ) == [2, 4, 5, 6, 8, 9]


@pytest.mark.parametrize("hot_rows", [1, 1000, 10_000])
def test_close_intervals_matches_reference_with_ties_and_duplicates(spark, hot_rows):
    rng = Random(3)
    starts = [
        None,
        *(datetime(2020, 1, day, hour) for day in (1, 2, 9) for hour in (0, 5, 23)),
    ]
    keys = ["hot"] * 8 + ["cold", None]
    rows = [
        (rng.choice(keys), rng.choice(starts), rng.randrange(400)) for _ in range(4000)
    ]
    expected = Counter()
    for key in ("hot", "cold", None):
        history = sorted((row for row in rows if row[0] == key), key=nulls_first)
        for row, (_, next_start, _) in pairwise([*history, (key, None, None)]):
            expected[(*row, next_start and next_start.date() - timedelta(1))] += 1
    versions_df = create_df(
        spark, rows, "key string, start timestamp_ntz, number int"
    ).repartition(5)
    assert (
        collect_multiset(close_intervals(versions_df, ["key"], "start", "end"))
        == expected
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        assert (
            collect_multiset(
                close_intervals(versions_df, ["key"], "start", "end", hot_rows)
            )
            == expected
        )


@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_close_intervals_shuffles_unskewed_data_once_and_splits_hot_keys(
    spark, hot_key
):
    key_expr = f"if(id % 3 = 0, id, {hot_key}) AS key"
    versions_df = spark.range(0, 9000, 1, 32).selectExpr(
        key_expr, "DATE'2020-01-01' + int(id % 4) AS start"
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        unskewed_df = close_intervals(
            versions_df.filter("key >= 0"), ["key"], "start", "end", hot_rows=1000
        )
        assert get_physical_plan(unskewed_df).count("Exchange") == 1
        closed_df = close_intervals(versions_df, ["key"], "start", "end", hot_rows=1000)
        assert largest_partition_share(closed_df.dropna(subset="end")) < 0.4


def test_as_of_join_selects_latest_effective_version(spark):
    rng = Random(4)

    def generate_date() -> date | None:
        return rng.choice(
            [
                None,
                date(1899, 1, 1),
                *(date(2020, 1, 1) + timedelta(rng.randrange(900)),) * 20,
            ]
        )

    versions = [
        (rng.choice(["long"] * 60 + ["short", None]), generate_date(), rng.randrange(5))
        for _ in range(400)
    ]
    rows = [
        (rng.choice(["long", "short", "none", None]), generate_date())
        for _ in range(600)
    ]

    def get_effective_version(key: str | None, as_of: date | None) -> tuple:
        candidates = [
            version[1:]
            for version in versions
            if key and as_of and version[0] == key and (version[1] or as_of) <= as_of
        ]
        return max(candidates, key=nulls_first, default=(None, None))

    joined_df = as_of_join(
        create_df(spark, rows, "key string, day date"),
        create_df(spark, versions, "key string, start date, rank int"),
        "key",
        "day",
        "start",
        prefer=["rank"],
    )
    assert collect_multiset(joined_df) == Counter(
        (*row, *get_effective_version(*row)) for row in rows
    )
