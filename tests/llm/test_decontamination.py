"""Tests for the containment search against a brute-force reference."""

from collections import Counter
from fractions import Fraction
from random import Random

import pytest
import regex

from starloom.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.texts import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_multiset, create_df, get_physical_plan, collect_tuples

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def shingles(words: list[str], width: int) -> set[tuple]:
    return set(zip(*(words[offset:] for offset in range(width)), strict=False))


def brute_force_matches(
    rows: list[tuple], items: list[tuple], threshold: str
) -> Counter:
    pairs = Counter()
    for doc_id, text in set(rows):
        doc_shingles = {width: shingles(tokenize(text), width) for width in range(6)}
        for item_id, item in set(items):
            width = min(len(tokenize(item)), 5)
            item_shingles = shingles(tokenize(item), width)
            if item_shingles and (
                overlap := len(item_shingles & doc_shingles[width])
            ) >= Fraction(threshold) * len(item_shingles):
                pairs[
                    doc_id,
                    item_id,
                    overlap,
                    len(item_shingles),
                    overlap / len(item_shingles),
                ] += 1
    return pairs


def generate_contaminated_corpus() -> tuple[list[tuple], list[tuple]]:
    """Generate benchmark items of varying length and documents containing progressively less of each item."""
    random = Random(7)
    items = [
        (n, generate_text(random, word_count))
        for n, word_count in enumerate([3, 5, 9, 14, 24, 39, 54, 200])
    ]
    rows = [
        *edge_case_rows(),
        (
            99,
            f"{generate_text(random, 20_000)} {items[3][1].upper()} {generate_text(random, 50)}",
        ),
    ]
    for _, item in items:
        words = item.split()
        for offset in range(13):
            rows.append(
                (
                    100 + len(rows),
                    f"{generate_text(random, 30)} {', '.join(words[offset:])} {generate_text(random, 30)}",
                )
            )
    return [*rows, rows[-1], (None, items[2][1])], [
        *items,
        items[1],
        (None, items[4][1]),
        (20, None),
        (21, "?!"),
    ]


@pytest.mark.parametrize("threshold", ["0.8", "0.5"])
def test_finds_exactly_the_pairs_meeting_threshold(spark, threshold):
    rows, items = generate_contaminated_corpus()
    docs = with_clashing_columns(create_documents_df(spark, rows))
    benchmark = with_clashing_columns(create_df(spark, items, ITEM_SCHEMA))
    matches = find_contamination(docs, benchmark, float(threshold))
    assert collect_multiset(matches) == brute_force_matches(rows, items, threshold)
    assert not regex.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(matches)
    )


def test_drops_only_contaminated_rows_for_duplicate_ids_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr("starloom.llm.frames.BROADCAST_ROWS", 0)
    item = generate_text(Random(8), 20)
    rows = [(1, item), (1, "clean"), (None, item), (None, None), (2, ""), (2, "")]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    clean_docs = drop_contaminated(docs, create_df(spark, [(1, item)], ITEM_SCHEMA))
    assert clean_docs.columns == docs.columns
    assert collect_multiset(clean_docs.select("doc_id", "text")) == Counter(
        [(1, "clean"), (None, None), (2, ""), (2, "")]
    )


def test_empty_corpus_or_benchmark_returns_no_pairs(spark):
    assert (
        collect_tuples(
            find_contamination(
                create_documents_df(spark, []),
                create_df(spark, [(1, "a b c d e")], ITEM_SCHEMA),
            )
        )
        == []
    )
    assert (
        collect_tuples(
            find_contamination(
                create_documents_df(spark, [(1, "a b c d e")]),
                create_df(spark, [], ITEM_SCHEMA),
            )
        )
        == []
    )
