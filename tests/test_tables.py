"""Test table-level operators: deduplication, data quality checks, diffs, profiling and cubes."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    grouping_id,
    lit,
    nullifzero,
    pmod,
    xxhash64,
)

from starloom.operators import checks
from starloom.operators.cubes import cube
from starloom.operators.dedupe import dedupe, surviving_record
from starloom.operators.profiling import count_missing_cells, profile_columns
from starloom.operators.rows import (
    drop_null_keys,
    project,
    sort_report,
    add_load_timestamp,
)
from tests.support import assert_same_rows, create_df, get_physical_plan, collect_tuples

JANUARY = date(2020, 1, 1)
FEBRUARY = date(2020, 2, 1)
RECORDS = [
    (1, FEBRUARY, "a"),
    (1, JANUARY, "c"),
    (1, JANUARY, "b"),
    (2, None, "z"),
    (2, JANUARY, "y"),
    (2, JANUARY, None),
    (3, None, "x"),
    (3, None, "x"),
]
EXPECTED_SURVIVORS = {
    "first": [(1, JANUARY, "b"), (2, None, "z"), (3, None, "x")],
    "last": [(1, FEBRUARY, "a"), (2, JANUARY, None), (3, None, "x")],
}


@pytest.fixture
def records(spark):
    return create_df(spark, RECORDS, "id int, day date, name string").repartition(3)


@pytest.mark.parametrize("keep", EXPECTED_SURVIVORS)
def test_window_and_aggregate_deduplication_keep_same_record(records, keep):
    survivors_df = records.groupBy("id").agg(
        surviving_record(["day", "name"], "day", keep).alias("winner")
    )
    assert (
        sorted(collect_tuples(dedupe(records, ["id"], "day", keep)))
        == EXPECTED_SURVIVORS[keep]
    )
    assert (
        sorted(collect_tuples(survivors_df.select("id", "winner.*")))
        == EXPECTED_SURVIVORS[keep]
    )


def test_dedupe_applies_window_group_limit_before_shuffle(records):
    pre_shuffle_plan = get_physical_plan(dedupe(records, ["id"], "day")).partition(
        "Exchange hashpartitioning"
    )[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_dedupe_rejects_invalid_keep_option(records):
    with pytest.raises(ValueError, match="keep"):
        dedupe(records, ["id"], "day", "newest")


def test_projection_null_key_filter_load_timestamp_and_sort(records):
    projected_df = project(
        drop_null_keys(records.filter("id > 1"), ["day"]),
        {"label": "name", "key": "id"},
    )
    report_df = sort_report(
        add_load_timestamp(projected_df, datetime(2025, 1, 1)), ["label"]
    )
    assert report_df.columns == ["label", "key", "dwh_create_date"]
    assert collect_tuples(report_df) == [
        (None, 2, datetime(2025, 1, 1)),
        ("y", 2, datetime(2025, 1, 1)),
    ]


def test_checks_flag_invalid_rows_and_pass_valid_rows(spark):
    schema = "id int, name string, cost int, start int, end int, day int, amount int, quantity int, price int"
    valid_rows = [
        (1, "a", 0, 1, 1, 20240229, 6, 2, 3),
        (2, None, 5, None, 0, None, 1, 1, 1),
    ]
    invalid_rows = [
        (1, "a ", -1, 2, 1, 20230229, 7, 2, 3),
        (None, " ", None, 1, 2, 0, 7, 2, 3),
    ]

    def run_checks(rows: list[tuple]) -> set[tuple]:
        df = create_df(spark, rows, schema)
        violations = {
            "key": checks.check_key(df, "id"),
            "key_with_nulls": checks.check_key(df, "id", flag_null=False),
            "trimmed": checks.check_trimmed(df, ["name"]),
            "range": checks.check_range(df, "cost", low=0, flag_null=True),
            "order": checks.check_order(df, "start", ["end"]),
            "date": checks.check_int_date(df, "day", 19000101, 20500101),
            "amounts": checks.check_amounts(df, "amount", "quantity", "price"),
        }
        return set(
            collect_tuples(
                checks.quality_report(
                    violations, {"names": checks.distinct_values(df, ["name"])}
                )
            )
        )

    expected_counts = {
        "key": 2,
        "key_with_nulls": 1,
        "trimmed": 2,
        "range": 2,
        "order": 1,
        "date": 2,
        "amounts": 1,
    }
    assert run_checks(valid_rows) == {(name, 0, True) for name in expected_counts} | {
        ("names", 2, None)
    }
    assert run_checks(valid_rows + invalid_rows) == {
        (name, count, False) for name, count in expected_counts.items()
    } | {("names", 4, None)}


def test_profiling_compares_values_using_native_column_types(spark):
    rows = [
        (9, "n/a", datetime(2020, 1, 1, 0, 0, 0, 5)),
        (10, " ", None),
        (10, "\U00020bb7" * 4, None),
    ]
    df = create_df(
        spark,
        [*rows, (None, None, None)],
        "number int, text string, moment timestamp_ntz",
    )
    assert set(collect_tuples(profile_columns(df, max_text_length=3))) == {
        ("number", 4, 1, 2, 2, "9", "10", 0, None, None, None),
        ("text", 4, 1, 3, 1, " ", "\U00020bb7" * 4, 8, 4, 1, 1),
        (
            "moment",
            4,
            3,
            1,
            1,
            "2020-01-01 00:00:00",
            "2020-01-01 00:00:00",
            0,
            None,
            None,
            None,
        ),
    }
    assert collect_tuples(count_missing_cells(df)) == [(4, 5, 1)]


def test_cube_matches_builtin_spark_cube(spark):
    def make_random_column(name: str, cardinality: int):
        return nullifzero(pmod(xxhash64("id", lit(name)), lit(cardinality))).alias(name)

    df = spark.range(900).select(
        make_random_column("a", 3),
        make_random_column("b", 4),
        make_random_column("c", 5),
        make_random_column("x", 300),
        make_random_column("y", 9),
        "id",
    )
    df = df.withColumn("x", col("x").cast("string"))
    expected_df = df.cube("a", "b", "c").agg(
        grouping_id().cast("int").alias("level"),
        F.sum("id").alias("id"),
        count_distinct("x").alias("xs"),
        count_distinct("y").alias("ys"),
    )
    actual_df = cube(df, ["a", "b", "c"], ["id"], {"xs": "x", "ys": "y"})
    assert_same_rows(actual_df, expected_df.select(*actual_df.columns))
