"""Test basket pairs, PageRank, connected components and text similarity against brute-force results."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from starloom.operators.components import connected_components, links_within
from starloom.operators.similarity import find_similar_pairs
from starloom.sources.staging import materialize
from tests.support import (
    collect_multiset,
    create_df,
    largest_partition_share,
    settings,
    collect_tuples,
)


@pytest.fixture(scope="module")
def baskets() -> list[list[int]]:
    rng = Random(5)
    small_baskets = [
        sorted(rng.sample(range(30), rng.randint(1, 6))) for _ in range(60)
    ]
    return [
        *small_baskets,
        [99],
        list(range(40)),
        list(range(15, 50)),
        list(range(0, 60, 2)),
        list(range(70, 92)),
    ]


@pytest.fixture(scope="module")
def items(spark, baskets):
    rows = [
        (f"order {basket_id}", item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    return materialize(create_df(spark, rows, "basket string, item long"))


def count_cooccurrences(baskets: list[list[int]]) -> Counter:
    return Counter(pair for basket in baskets for pair in combinations(basket, 2))


def test_connected_components_handles_long_chain_hub_and_cycles(spark):
    rng = Random(6)
    chain = rng.sample(range(100, 400), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, spoke) for spoke in range(500, 600)),
        (7, 8),
        (8, 7),
        (9, 9),
    ]
    expected = {
        **dict.fromkeys(range(101, 400), 100),
        **dict.fromkeys([*range(501, 600), 999], 500),
        8: 7,
    }
    assert (
        dict(
            collect_tuples(
                connected_components(create_df(spark, edges, "a long, b long"))
            )
        )
        == expected
    )


def test_links_group_members_to_minimum_node(spark):
    members_df = create_df(
        spark,
        [("x", 3), ("x", 1), ("x", 2), ("y", 4), (None, 5), (None, 6)],
        "group string, node int",
    )
    assert sorted(collect_tuples(links_within(members_df, ["group"], "node"))) == [
        (1, 2),
        (1, 3),
    ]


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize(("max_edits", "kept"), [(1, 1), (2, 1), (2, 3), (2, 6)])
def test_signatures_find_all_pairs_within_edit_distance(spark, max_edits, kept):
    rng = Random(7)

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "a", "b", "\U00020bb7"])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    seeds = ["", "ab", "abba b", "ana bergström", "b" * 9, "the quick brown fox jumps"]
    texts = sorted(
        {
            (rng.randrange(2), apply_random_edits(seed))
            for seed in seeds
            for _ in range(40)
        }
    )
    expected = {
        (a, b, distance)
        for (a, (block, text)), (b, (other_block, other_text)) in combinations(
            enumerate(texts), 2
        )
        if block == other_block
        and (distance := edit_distance(text, other_text)) <= max_edits
    }
    texts_df = create_df(
        spark,
        [(*text, text_id) for text_id, text in enumerate(texts)],
        "block int, text string, id long",
    )
    assert collect_multiset(
        find_similar_pairs(texts_df, max_edits, {0: kept})
    ) == Counter(expected)
