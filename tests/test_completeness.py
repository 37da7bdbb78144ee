"""Tests for order number gaps and monthly restatements. All sales lines are synthetic."""

from collections import Counter
from datetime import date
from itertools import pairwise
from random import Random

from starloom.operators.sequences import find_sequence_gaps
from starloom.quality.completeness import check_order_number_gaps, delivery_restatement
from starloom.schemas import NEXT_SALES, SALES
from tests.support import (
    LARGE_DATA_SETTINGS,
    collect_multiset,
    create_df,
    settings,
    write_inputs,
)


def line(order_number: str | None, date_key: int = 20240105, amount: int = 10) -> tuple:
    return (order_number, "P", 1, date_key, date_key, date_key, amount, 1, amount)


def test_sequence_gaps_match_sorted_pairwise_reference(spark):
    rng = Random(3)
    groups = {
        "dense": [number for number in range(-200, 900) if rng.random() < 0.95] * 2,
        "word edges": [0, 63, 64, 127, 129, 191, 256, -1, -64, -65],
        "whole": list(range(300)),
        "single": [5],
        None: [-(2**63), 7, 2**63 - 1],
    }
    rows = [
        (name, number)
        for name, numbers in groups.items()
        for number in [*numbers, None]
    ]
    expected = [
        (name, low + 1, high - 1)
        for name, numbers in groups.items()
        for low, high in pairwise(sorted(numbers))
        if high - low > 1
    ]
    with settings(spark, LARGE_DATA_SETTINGS):
        gaps_df = find_sequence_gaps(
            create_df(spark, rows, "name string, number bigint"), ["name"], "number"
        )
        assert collect_multiset(gaps_df) == Counter(expected)


def test_reports_gaps_per_series_and_unparseable_order_numbers(spark, tmp_path):
    overflow_number = "SO" + "9" * 39
    order_numbers = [
        "SO1",
        "SO002",
        "SO5",
        "so3",
        "SO4 ",
        overflow_number,
        "S1O3",
        "S1O6",
        "7",
        "9",
        "",
        None,
    ]
    gaps_df = check_order_number_gaps(
        spark,
        write_inputs(tmp_path, {SALES: [line(number) for number in order_numbers]}),
    )
    unparseable_rows = [
        (number.rstrip("9"), None, None, None, number)
        for number in ("SO4 ", overflow_number, "")
    ]
    assert collect_multiset(gaps_df) == Counter(
        [
            ("SO", 3, 4, 2, None),
            ("S1O", 4, 5, 2, None),
            ("", 8, 8, 1, None),
            *unparseable_rows,
        ]
    )


def test_finds_gaps_in_20_digit_order_numbers(spark, tmp_path):
    order_numbers = [
        f"{series}{base + offset:020}"
        for series, base in [("A", 0), ("B", 10**19)]
        for offset in (1, 2, 9)
    ]
    gaps_df = check_order_number_gaps(
        spark,
        write_inputs(tmp_path, {SALES: [line(number) for number in order_numbers]}),
    )
    assert collect_multiset(gaps_df) == Counter(
        [("A", 3, 8, 6, None), ("B", 10**19 + 3, 10**19 + 8, 6, None)]
    )


def test_restatement_reports_cause_of_each_change(spark, tmp_path):
    existing_rows = [
        line("same"),
        line("moved"),
        line("dearer"),
        line("untouched"),
        line(None),
    ]
    incoming_rows = [
        line("same"),
        line("moved", 20240205),
        line("dearer", amount=14),
        line("new", 0),
        line(None),
    ]
    restatement_df = delivery_restatement(
        spark, write_inputs(tmp_path, {SALES: existing_rows, NEXT_SALES: incoming_rows})
    )
    assert collect_multiset(restatement_df) == Counter(
        [
            (date(2024, 1, 1), "moved_out", 1, -1, -1, -10),
            (date(2024, 2, 1), "moved_in", 1, 1, 1, 10),
            (date(2024, 1, 1), "corrected", 1, 0, 0, 4),
            (None, "new", 1, 1, 1, 10),
        ]
    )
