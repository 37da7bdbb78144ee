"""Test shuffle optimizations in record matching."""

import pytest

from starloom.matching.golden import merge_persons
from starloom.operators.similarity import _generate_signatures, find_similar_pairs
from tests.support import create_df, get_physical_plan, collect_tuples


def test_signatures_are_unique_per_text(spark):
    texts_df = create_df(
        spark,
        [(1, "b", "abcdefghijkl", 2)],
        "id long, block string, text string, block_size long",
    )
    signatures = collect_tuples(
        _generate_signatures(texts_df, 2, {0: 1}).select("id", "signature", "own")
    )
    assert len(signatures) == len({signature for _, signature, _ in signatures})
    assert sum(is_own for *_, is_own in signatures) == 3


@pytest.mark.parametrize("large_block", [0, 3, 100])
def test_similar_pairs_are_independent_of_large_block_threshold(spark, large_block):
    rows = [
        (1, "x", "ana berg"),
        (2, "x", "anna burg"),
        (3, "x", "otto"),
        (4, "y", "ana berg"),
        (5, "y", "na ber"),
    ]
    texts_df = create_df(spark, rows, "id long, block string, text string")
    assert sorted(
        collect_tuples(find_similar_pairs(texts_df, 2, large_block=large_block))
    ) == [(1, 2, 2), (4, 5, 2)]


def test_merge_aggregates_only_persons_with_multiple_records(spark):
    string_columns = [
        "customer_number",
        "first_name",
        "last_name",
        "marital_status",
        "erp_gender",
        "birthdate",
        "country",
    ]
    linked_df = create_df(
        spark,
        [(1, 1, 7), (2, 1, 8), (3, 3, None)],
        "id long, person_id long, customer_id long",
    ).selectExpr(
        "*",
        "string(NULL) AS crm_gender",
        "date(NULL) AS create_date",
        *(f"string(id) AS {name}" for name in string_columns),
    )
    persons_df = merge_persons(linked_df)
    assert "LeftSemi" in get_physical_plan(persons_df)
    assert sorted(collect_tuples(persons_df)) == [
        (1, 7, *"2" * 7, None, 2, 2),
        (3, None, *"3" * 7, None, 0, 1),
    ]
