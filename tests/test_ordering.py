"""Test row numbers, ranks, running totals and quantiles against Python reference implementations."""

from collections import Counter
from fractions import Fraction
from itertools import groupby
from math import ceil
from statistics import median as true_median

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from starloom.operators.ordering import rank_descending, running_totals, surrogate_key
from starloom.operators.quantiles import distribution, median, quantile
from starloom.plans.gold_views import build_row_number_sql
from tests import support
from tests.support import (
    LARGE_DATA_SETTINGS,
    collect_multiset,
    create_df,
    nulls_first,
    collect_tuples,
)

SCHEMA = "team string, score int"
# Low-cardinality values produce groups and ties that span many range partitions.
TEAMS = st.sampled_from([None, "", "a", "a", "a", "B", "Ａ", "\U00020bb7"])
ROWS = st.lists(
    st.tuples(TEAMS, st.none() | st.integers(-3, 9)), min_size=20, max_size=90
)
few_examples = settings(max_examples=3, deadline=None, database=None, derandomize=True)


@pytest.fixture(scope="module", autouse=True)
def many_slices(spark):
    with support.settings(spark, LARGE_DATA_SETTINGS):
        yield


def numbered(rows: list[tuple]) -> list[tuple]:
    return [
        (row_number, *row)
        for row_number, row in enumerate(sorted(rows, key=nulls_first), 1)
    ]


@few_examples
@given(rows=ROWS)
@example(rows=[])
def test_surrogate_keys_are_consecutive_in_sort_order(spark, rows):
    keyed_df = surrogate_key(
        create_df(spark, rows, SCHEMA).repartition(3), ["team", "score"], "key"
    )
    assert sorted(collect_tuples(keyed_df)) == numbered(rows)


@few_examples
@given(rows=ROWS)
@example(rows=[])
def test_sql_row_numbers_are_consecutive_in_sort_order(spark, rows):
    columns = ["team", "score"]
    query = build_row_number_sql(
        "SELECT * FROM {rows}", columns, columns, "key", slices=8
    )
    assert sorted(
        collect_tuples(spark.sql(query, rows=create_df(spark, rows, SCHEMA)))
    ) == numbered(rows)


def test_row_number_sql_distributes_duplicates_across_partitions(spark):
    skewed_df = spark.range(60_000).selectExpr(
        "if(id BETWEEN 10 AND 59000, 10, id) AS value"
    )
    keyed_df = spark.sql(
        build_row_number_sql(
            "SELECT * FROM {rows}", ["value"], ["value"], "key", slices=32
        ),
        rows=skewed_df,
    )
    assert sorted(collect_tuples(keyed_df)) == numbered(collect_tuples(skewed_df))
    assert support.largest_partition_share(keyed_df) < 1 / 3


def test_surrogate_key_distributes_duplicates_across_partitions(spark):
    duplicates_df = spark.range(0, 8000, 1, 16).select(lit("same").alias("text"))
    keyed_df = surrogate_key(duplicates_df, ["text"], "key")
    assert sorted(key for key, _ in collect_tuples(keyed_df)) == list(range(1, 8001))
    assert len(keyed_df.inputFiles()) >= 4


@few_examples
@given(rows=ROWS)
@example(rows=[])
def test_running_totals_accumulate_across_partitions(spark, rows):
    indexed_rows = [(team, step, score) for step, (team, score) in enumerate(rows)]
    expected = []
    for _, group in groupby(
        sorted(indexed_rows, key=nulls_first), key=lambda row: row[0]
    ):
        group_rows = list(group)
        scores = [score or 0 for _, _, score in group_rows]
        lagged_scores = [None, *(score for _, _, score in group_rows)]
        expected += [
            (*row, n + 1, sum(scores[: n + 1]), sum(scores), lagged_scores[n])
            for n, row in enumerate(group_rows)
        ]
    totals_df = running_totals(
        create_df(spark, indexed_rows, "team string, step int, score int"),
        ["team"],
        ["step"],
        {"position": lit(1), "so_far": "score"},
        overall={"in_all": "score"},
        previous={"last_score": "score"},
    )
    assert sorted(collect_tuples(totals_df), key=nulls_first) == expected


@few_examples
@given(rows=ROWS)
def test_ties_share_a_rank(spark, rows):
    rows = [(team, score or 0) for team, score in rows]
    expected = [
        (
            team,
            score,
            1
            + sum(
                other_team == team and other_score > score
                for other_team, other_score in rows
            ),
        )
        for team, score in rows
    ]
    ranked_df = rank_descending(
        create_df(spark, rows, SCHEMA), ["team"], "score", "rank"
    )
    assert collect_multiset(ranked_df) == Counter(expected)


@few_examples
@given(rows=ROWS)
def test_quantiles_are_exact(spark, rows):
    probability = Fraction(95, 100)
    scores_by_team = {
        team: sorted(
            score
            for other_team, score in rows
            if other_team == team and score is not None
        )
        for team, _ in rows
    }
    expected = {
        (team, true_median(scores), scores[ceil(probability * len(scores)) - 1])
        for team, scores in scores_by_team.items()
        if scores
    }
    distribution_df = distribution(create_df(spark, rows, SCHEMA), ["team"], "score")
    assert (
        set(
            collect_tuples(
                distribution_df.groupBy("team").agg(
                    median("score"), quantile("score", probability)
                )
            )
        )
        == expected
    )
