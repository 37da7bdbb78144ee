"""Tests for suffix-array deduplication against a brute-force reference."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.repeats import remove_repeats
from starloom.llm.suffix_sort import suffix_ranks
from tests.llm.texts import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_multiset, collect_tuples


def brute_force_remove_repeats(rows: list[tuple], length: int) -> Counter:
    """Return a multiset of each row's ID, retained bytes and removed span boundaries."""
    texts = [(text or "").encode() for _, text in rows]
    substring_counts = Counter(
        text[offset : offset + length]
        for text in texts
        for offset in range(len(text) - length + 1)
    )
    expected = Counter()
    for (doc_id, _), text in zip(rows, texts, strict=True):
        duplicate_mask = np.zeros(len(text), bool)
        for offset in range(len(text) - length + 1):
            if substring_counts[text[offset : offset + length]] > 1:
                duplicate_mask[offset : offset + length] = True
        bounds = (
            np.diff(duplicate_mask, prepend=False, append=False).nonzero()[0].tolist()
        )
        expected[
            doc_id,
            np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes(),
            tuple(bounds),
        ] += 1
    return expected


def collect_removal_results(result) -> Counter:
    bounds_expr = "flatten(transform(spans, span -> array(span.start, span.end)))"
    return Counter(
        (doc_id, retained, tuple(bounds))
        for doc_id, retained, bounds in collect_tuples(
            result.selectExpr("doc_id", "kept", bounds_expr)
        )
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a" * 21, b"ab" * 9, b"\x00", b"\xff", b"b"]), max_size=40
    ),
    st.integers(1, 50),
)
def test_suffix_ranks_match_naive_sort(chunks, depth):
    text = b"".join(chunks) + b"z" * (depth + 1)
    count = len(text) - depth + 1
    keys = [
        (offset >= count // 2, text[offset : offset + depth]) for offset in range(count)
    ]
    sizes = np.array([count // 2, count - count // 2])
    ranks = suffix_ranks(np.frombuffer(text, np.uint8), np.arange(count), sizes, depth)
    sorted_keys = sorted(keys)
    assert ranks.tolist() == [sorted_keys.index(key) for key in keys]


def test_repeated_passages_duplicates_and_edge_cases_match_brute_force(spark):
    random = Random(2)
    passage = generate_text(random, 70, "cc")
    boundary_text = generate_text(random, 80)
    rows = [
        *edge_case_rows(),
        *(
            (
                10 + n,
                f"{generate_text(random, 40)} {passage} {generate_text(random, 40)}",
            )
            for n in range(5)
        ),
        (20, f"{boundary_text} and again {boundary_text[:300]}"),
        (21, "ha " * 12_000),
        (22, "x" * 200),
        (23, "y" * 201),
        # Boundary cases: exactly the minimum length, one byte too short, and a repeat split across two documents.
        (24, f"<{boundary_text[300:500]}>"),
        (25, f"[{boundary_text[330:529]}]"),
        (26, boundary_text[350:450]),
        (27, boundary_text[450:560]),
    ]
    result = remove_repeats(with_clashing_columns(create_documents_df(spark, rows)))
    assert collect_removal_results(result) == brute_force_remove_repeats(rows, 200)
    assert set(collect_tuples(result.select("key", "length"))) == {
        ("own key", "own length")
    }


@pytest.mark.parametrize("length", [3, 40])
def test_splitting_oversized_buckets_preserves_result(spark, length):
    random = Random(3)
    shared_line = "a line that every one of them has"

    def generate_noise() -> str:
        return "".join(
            random.choices(
                "abc" if length > 3 else [chr(code) for code in range(48, 123)], k=12
            )
        )

    rows = [
        *((n, generate_noise() + shared_line + generate_noise()) for n in range(150)),
        *[(200, "z" * 90)] * 40,
    ]
    result = remove_repeats(
        create_documents_df(spark, rows), length, bucket_bytes=32 * length
    )
    assert collect_removal_results(result) == brute_force_remove_repeats(rows, length)


def test_whole_characters_option_produces_valid_utf8(spark):
    # In UTF-8, the characters before the passage share their last byte, and those after it share their first byte.
    rows = [(1, "1ä0123456789é1"), (2, "2Ф0123456789ü2")]
    result = remove_repeats(create_documents_df(spark, rows), 10, whole_characters=True)
    assert collect_multiset(result.select("doc_id", "kept")) == Counter(
        [(1, b"11"), (2, b"22")]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_removal_results(remove_repeats(create_documents_df(spark, [])))
        == Counter()
    )
