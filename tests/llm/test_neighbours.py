"""Tests for nearest-neighbour search against a brute-force reference."""

from collections import defaultdict

import numpy as np
import pytest

from starloom.llm.kmeans_tree import KMeansTree
from starloom.llm.neighbours import build_index, calibrate_visits, nearest_neighbours
from tests.llm.texts import with_clashing_columns
from tests.support import create_df, collect_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def generate_clustered_vectors(count: int) -> np.ndarray:
    """Generate vectors clustered around 30 centroids, with widely varying norms."""
    random = np.random.default_rng(3)
    points = random.normal(size=(30, 16))[
        random.integers(30, size=count)
    ] + random.normal(0, 0.5, (count, 16))
    return (points * random.lognormal(0, 0.4, (count, 1))).astype(np.float32)


def test_meets_recall_target_on_duplicate_heavy_data_without_visiting_all_leaves(spark):
    vectors = generate_clustered_vectors(3000)
    vectors[::3] = 4 * vectors[0]
    vectors[1::6] = vectors[1] * np.linspace(3, 3.01, 500, dtype=np.float32)[:, None]
    df = create_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    index = build_index(df, sample_rows=1500, leaf_rows=16)
    assert index.leaf_sizes.sum() == 3000

    matches_by_query = defaultdict(list)
    result = nearest_neighbours(index, df.filter("vec_id % 5 = 0"), 10, shard_rows=300)
    for query, rank, neighbour, score, _, calibrated_recall in sorted(
        collect_tuples(result)
    ):
        matches_by_query[query].append((-score, neighbour))
        assert rank == len(matches_by_query[query]) and calibrated_recall >= 0.95
    hits, vectors_f64 = 0, vectors.astype(np.float64)
    for query in range(0, 3000, 5):
        scores = (vectors_f64 * vectors_f64[query]).sum(axis=1)
        scores[query] = -np.inf
        neighbours = [neighbour for _, neighbour in matches_by_query[query]]
        assert len(set(neighbours)) == 10 and matches_by_query[query] == sorted(
            matches_by_query[query]
        )
        assert [-score for score, _ in matches_by_query[query]] == pytest.approx(
            scores[neighbours].tolist(), rel=1e-12
        )
        hits += len(set(neighbours) & set(np.argsort(-scores, kind="stable")[:10]))
    assert hits >= 0.93 * 6000

    probes = index.rows.filter("id < 100").toArrow()
    low_recall_visits, high_recall_visits = (
        calibrate_visits(index, probes, 10, recall)[0] for recall in (0.5, 0.95)
    )
    assert (
        low_recall_visits < high_recall_visits < np.count_nonzero(index.leaf_sizes) / 3
    )


def test_oversized_leaf_is_searched_in_shards(spark):
    df = create_df(spark, [(n, [1, n]) for n in range(200)], VECTOR_SCHEMA)
    result = nearest_neighbours(build_index(df, sample_rows=5), df, 1, shard_rows=30)
    assert dict(collect_tuples(result.select("query_id", "vec_id"))) == {
        0: 1,
        **dict.fromkeys(range(1, 199), 199),
        199: 198,
    }


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
        [1, 2, 3],
    ]
    rows = [
        (0, [1, 0]),
        (3, [2, 1]),
        (2, [2, 5]),
        (2, [2, 5]),
        (1, [-1, 0]),
        (1, [9, 9]),
        (None, [1, 1]),
    ]
    df = with_clashing_columns(
        create_df(spark, [*rows, *enumerate(invalid_vectors, 10)], VECTOR_SCHEMA)
    )
    result = nearest_neighbours(
        build_index(df, leaf_rows=1), df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert sorted(row[:4] for row in collect_tuples(result)) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1, 2])]])
def test_empty_or_single_vector_index_returns_no_neighbours(spark, rows):
    df = create_df(spark, rows, VECTOR_SCHEMA)
    assert collect_tuples(nearest_neighbours(build_index(df), df)) == []


def test_traversal_visits_every_leaf_once():
    vectors = generate_clustered_vectors(2000).astype(np.float64)
    tree = KMeansTree.fit(vectors, branching=4, leaf_rows=20)
    leaves = [node for node, children in enumerate(tree.children) if not children]
    assert sorted(tree.best_bins(vectors[0])) == leaves and set(
        tree.leaves_of(vectors)
    ) <= set(leaves)
