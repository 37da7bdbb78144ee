"""Approximate nearest neighbour search by inner product, using a k-means tree.

The tree is fitted on a bounded sample and broadcast; the vectors stay in a DataFrame, tagged with their leaf.
Each query is routed to leaves by best-bin-first traversal. The number of leaf visits is calibrated by
answering a sample of queries by brute force and increasing the visits until the target recall is met.
Leaves are packed into shards of bounded size, oversized leaves are split, and each shard processes its
queries in blocks, so per-task memory does not grow with the data.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    exists,
    forall,
    isnotnull,
    lit,
    size,
    xxhash64,
)

from starloom.llm.arrays import concat_ranges, run_bounds
from starloom.llm.frames import (
    materialize_and_count,
    releasing_shuffles,
    distribute_library,
)
from starloom.llm.kmeans_tree import KMeansTree
from starloom.llm.training import sample_by_hash
from starloom.operators.rows import spread
from starloom.sources.staging import materialize

_SCORED_SCHEMA = "query_id long, vec_id long, leaf int, score double"
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class VectorIndex:
    """``rows`` holds each vector's ``id``, ``vector`` and ``leaf``; ``leaf_sizes`` is the row count per tree node."""

    tree: Broadcast
    rows: DataFrame
    leaf_sizes: np.ndarray

    @property
    def dimension(self) -> int:
        return self.tree.value.centres.shape[1]


def build_index(
    vectors: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    branching: int = 16,
    leaf_rows: int = 32,
    sample_rows: int = 32_768,
) -> VectorIndex:
    """Index all valid vectors, using a tree fitted on ``sample_rows`` samples with up to ``leaf_rows`` per leaf.

    A row is dropped if its integer id is null, or if its vector is null, is all zeros, contains a null or
    non-finite value, or does not have the most common dimension. Duplicate ids keep the smallest vector.
    """
    spark = vectors.sparkSession
    distribute_library(spark)
    valid_df = materialize(_select_valid_vectors(vectors, id_col, vector_col))
    length_counts = valid_df.groupBy(size("vector").alias("length")).count()
    dimension, count = length_counts.orderBy(desc("count"), "length").first() or (0, 0)
    valid_df = valid_df.filter(size("vector") == dimension)

    sample = (
        _to_matrix(sample_by_hash(valid_df, "id", sample_rows, count).toArrow())
        if count
        else np.zeros((1, 1))
    )
    tree = spark.sparkContext.broadcast(
        KMeansTree.fit(np.unique(sample, axis=0), branching, leaf_rows)
    )

    def assign_leaves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "leaf", pa.array(tree.value.leaves_of(_to_matrix(batch)))
            )

    indexed_df = materialize(
        valid_df.mapInArrow(assign_leaves, f"{valid_df.schema.toDDL()}, leaf int")
    )
    return VectorIndex(
        tree, indexed_df, _count_rows_per_leaf(indexed_df, len(tree.value.centres))
    )


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    calibration_queries: int = 256,
    shard_rows: int = 8192,
) -> DataFrame:
    """Return ``query_id``, one-based ``rank``, ``vec_id`` and ``score`` for each query's approximate top ``k``.

    The score is the exact inner product in double precision, and ties go to the smaller id. Every row also
    includes the ``leaf_visits`` chosen and the ``calibrated_recall`` measured during calibration.

    A query never matches its own id, and returns all other vectors if there are fewer than ``k``. Queries are
    validated as in ``build_index``. Invalid queries, an empty index or an empty query DataFrame produce no
    rows. Other columns are ignored, regardless of their names.
    """
    spark = queries.sparkSession
    with releasing_shuffles(spark):
        index = _limit_duplicate_vectors(index, k + 1)
        valid_df, count = materialize_and_count(
            _select_valid_vectors(queries, id_col, vector_col).filter(
                size("vector") == index.dimension
            )
        )
        query_sample = sample_by_hash(
            valid_df, "id", calibration_queries, count
        ).toArrow()
        visits, measured_recall = calibrate_visits(index, query_sample, k, recall)
        route = partial(
            _route_queries,
            tree=index.tree,
            leaf_sizes=index.leaf_sizes,
            visits=visits,
            k=k,
        )
        routes = materialize(
            spread(valid_df, ["id"]).mapInArrow(
                route, f"{valid_df.schema.toDDL()}, leaves array<int>"
            )
        )
    top_k_df = _top_k_per_query(_search_shards(index, routes, k, shard_rows), k).select(
        "query_id", "rank", "vec_id", "score"
    )
    return top_k_df.withColumns(
        {"leaf_visits": lit(visits), "calibrated_recall": lit(measured_recall)}
    )


def _limit_duplicate_vectors(index: VectorIndex, max_copies: int) -> VectorIndex:
    """Keep the ``max_copies`` smallest ids per vector. Ties go to the smaller id, so the rest are never returned."""
    row_number = F.row_number().over(
        Window.partitionBy(xxhash64("vector"), "vector").orderBy("id")
    )
    limited_df = materialize(
        index.rows.withColumn("copy", row_number)
        .filter(col("copy") <= max_copies)
        .drop("copy")
    )
    return VectorIndex(
        index.tree, limited_df, _count_rows_per_leaf(limited_df, len(index.leaf_sizes))
    )


def calibrate_visits(
    index: VectorIndex, sample: pa.Table, k: int, recall: float
) -> tuple[int, float]:
    """Increase leaf visits until the sample queries' mean recall, minus two standard errors, reaches ``recall``.

    Returns the number of visits and the corresponding recall, measured against brute-force search.
    """
    if not len(sample):
        return 1, 1.0
    sample_bc = index.rows.sparkSession.sparkContext.broadcast(
        (sample["id"].to_numpy(), _to_matrix(sample))
    )

    def brute_force_search(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ids, queries = sample_bc.value
        for batch in batches:
            vectors = _to_matrix(batch)
            for offset in range(0, len(ids), _QUERY_BATCH_SIZE):
                chunk = slice(offset, offset + _QUERY_BATCH_SIZE)
                yield _top_scores(
                    ids[chunk],
                    queries[chunk],
                    batch,
                    vectors,
                    queries[chunk] @ vectors.T,
                    k,
                )

    ground_truth = (
        _top_k_per_query(index.rows.mapInArrow(brute_force_search, _SCORED_SCHEMA), k)
        .groupBy("query_id")
        .agg(collect_list("leaf"))
    )
    true_leaves = dict(ground_truth.collect())
    visit_ranks = [
        _leaf_visit_ranks(index, query, true_leaves[query_id])
        for query_id, query in zip(*sample_bc.value, strict=True)
        if query_id in true_leaves
    ]
    visits, recalls = 1, np.ones(1)
    while visit_ranks:
        recalls = np.array([np.mean(ranks <= visits) for ranks in visit_ranks])
        if recalls.mean() - 2 * recalls.std() / np.sqrt(len(recalls)) >= min(recall, 1):
            break
        visits += 1 + visits // 20
    return visits, float(recalls.mean())


def _leaf_visit_ranks(
    index: VectorIndex, query: np.ndarray, leaves: list[int]
) -> np.ndarray:
    """Return the one-based rank of each of ``leaves`` in the query's traversal order."""
    rank_by_leaf = {
        leaf: rank for rank, leaf in enumerate(index.tree.value.best_bins(query), 1)
    }
    return np.array([rank_by_leaf[leaf] for leaf in leaves])


def _select_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    df = vectors.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    df = df.filter(isnotnull("id") & is_finite & exists("vector", lambda x: x != 0))
    return df.groupBy("id").agg(F.min("vector").alias("vector"))


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    vectors = (
        rows["vector"].combine_chunks()
        if isinstance(rows, pa.Table)
        else rows["vector"]
    )
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(rows), -1)


def _count_rows_per_leaf(df: DataFrame, num_nodes: int) -> np.ndarray:
    counts = df.groupBy("leaf").count().toArrow()
    sizes = np.zeros(num_nodes, np.int64)
    sizes[counts["leaf"].to_numpy()] = counts["count"].to_numpy()
    return sizes


def _top_k_per_query(scored_df: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return scored_df.withColumn("rank", F.row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _route_queries(
    batches: Iterable[pa.RecordBatch],
    tree: Broadcast,
    leaf_sizes: np.ndarray,
    visits: int,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Add the sorted ``leaves`` to search for each query, exceeding ``visits`` if they contain too few vectors."""
    sizes = leaf_sizes.tolist()

    def select_leaves(query: np.ndarray) -> np.ndarray:
        leaves, num_candidates = [], 0
        for leaf in tree.value.best_bins(query):
            leaves.append(leaf)
            num_candidates += sizes[leaf]
            if len(leaves) >= visits and num_candidates > k:
                break
        return np.sort(np.array(leaves, np.int32))

    for batch in batches:
        yield batch.append_column(
            "leaves",
            pa.array(map(select_leaves, _to_matrix(batch)), pa.list_(pa.int32())),
        )


def _shard_layout(
    leaf_sizes: np.ndarray, shard_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each leaf's shard id (the shard's first leaf) and the number of parts that shard is split into.

    Adjacent leaves share a shard, since the same queries tend to visit them. Shards are roughly equal in size.
    """
    total = max(int(leaf_sizes.sum()), 1)
    rows_per_shard = -(-total // -(-total // shard_rows))
    starts, ends = run_bounds(
        (np.cumsum(leaf_sizes) - leaf_sizes // 2 - 1) // rows_per_shard
    )
    parts = np.maximum(-(-np.add.reduceat(leaf_sizes, starts) // shard_rows), 1)
    return np.repeat(starts, ends - starts).astype(np.int32), np.repeat(
        parts, ends - starts
    )


def _search_shards(
    index: VectorIndex, routes: DataFrame, k: int, shard_rows: int
) -> DataFrame:
    """Return each query's top ``k`` vectors from every shard part it is routed to."""
    shard_of, parts = _shard_layout(index.leaf_sizes, shard_rows)
    requests = routes.mapInArrow(
        partial(_split_routes_by_shard, shard_of=shard_of),
        f"{routes.schema.toDDL()}, leaf int",
    )
    blocks = -(-_count_rows_per_leaf(requests, len(shard_of))[shard_of] // shard_rows)
    layout = {
        "leaf": np.arange(len(parts), dtype=np.int32),
        "shard": shard_of,
        "parts": parts,
        "blocks": blocks,
    }

    def group_by_tile(df: DataFrame, salt_col: str, explode_col: str) -> GroupedData:
        """Hash each row to one ``salt_col`` value in its shard and replicate it across all ``explode_col`` values."""
        # Safe to broadcast: the layout has one row per tree node, so it is bounded by the sample size.
        joined_df = df.join(
            broadcast(df.sparkSession.createDataFrame(pa.table(layout))), "leaf"
        )
        salted_df = joined_df.filter("blocks > 0").selectExpr(
            "shard",
            f"pmod(xxhash64(id), {salt_col}s) AS {salt_col}",
            f"explode(sequence(0L, {explode_col}s - 1)) AS {explode_col}",
            *df.columns,
        )
        return spread(salted_df, ["shard", "part", "block"]).groupBy(
            "shard", "part", "block"
        )

    tiles = group_by_tile(requests, salt_col="block", explode_col="part").cogroup(
        group_by_tile(index.rows, salt_col="part", explode_col="block")
    )
    return tiles.applyInArrow(
        lambda queries, candidates: _search_shard_part(queries, candidates, k),
        _SCORED_SCHEMA,
    )


def _split_routes_by_shard(
    batches: Iterable[pa.RecordBatch], shard_of: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and shard, with the ``leaves`` to search and the shard's first ``leaf``."""
    for batch in batches:
        for chunk in (
            batch.slice(offset, _QUERY_BATCH_SIZE)
            for offset in range(0, len(batch), _QUERY_BATCH_SIZE)
        ):
            query_idx = chunk["leaves"].value_parent_indices().to_numpy()
            leaves = chunk["leaves"].flatten()
            shard_ids = shard_of[leaves.to_numpy()]
            starts, _ = run_bounds(query_idx * len(shard_of) + shard_ids)
            leaf_lists = pa.ListArray.from_arrays(
                np.append(starts, len(leaves)).astype(np.int32), leaves
            )
            queries = chunk.select(["id", "vector"]).take(query_idx[starts])
            yield queries.append_column("leaves", leaf_lists).append_column(
                "leaf", pa.array(shard_ids[starts])
            )


def _search_shard_part(requests: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Score each query against the ``candidates`` in the leaves it visits and return its top ``k``."""
    candidates = candidates.sort_by("leaf")
    results = []
    if len(candidates):
        vectors = _to_matrix(candidates)
        candidate_leaves = candidates["leaf"].to_numpy()
        for batch in requests.to_batches(_QUERY_BATCH_SIZE):
            queries = _to_matrix(batch)
            leaves = batch["leaves"].flatten().to_numpy()
            leaf_order = np.argsort(leaves)
            leaves = leaves[leaf_order]
            query_idx = batch["leaves"].value_parent_indices().to_numpy()[leaf_order]
            products = np.full((len(queries), len(vectors)), -np.inf)
            for start, end in zip(*run_bounds(leaves), strict=True):
                leaf_slice = slice(
                    *np.searchsorted(
                        candidate_leaves, [leaves[start], leaves[start] + 1]
                    )
                )
                products[query_idx[start:end], leaf_slice] = (
                    queries[query_idx[start:end]] @ vectors[leaf_slice].T
                )
            results.append(
                _top_scores(
                    batch["id"].to_numpy(), queries, candidates, vectors, products, k
                )
            )
    fields = {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "leaf": pa.int32(),
        "score": pa.float64(),
    }
    return pa.Table.from_batches(results, pa.schema(fields))


def _top_scores(
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidates: pa.Table | pa.RecordBatch,
    vectors: np.ndarray,
    products: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Return each query's top ``k`` candidates from ``products``, where unscored pairs are negative infinity.

    Matrix multiplication can round identical vectors differently. Scores above or within rounding tolerance
    of the k-th best are therefore recomputed in a fixed summation order, so that ties compare exactly equal.
    """
    ids = candidates["id"].to_numpy()
    products[query_ids[:, None] == ids] = -np.inf
    kth_score = np.partition(products, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    query_idx, vec_idx = (
        (products >= (kth_score - tolerance)[:, None]) & (products > -np.inf)
    ).nonzero()
    scores = np.zeros(len(query_idx))
    for dim in range(vectors.shape[1]):
        scores += queries[query_idx, dim] * vectors[vec_idx, dim]

    starts, ends = run_bounds(query_idx)
    top_k = np.lexsort((ids[vec_idx], -scores, query_idx))[
        concat_ranges(starts, np.minimum(ends - starts, k))
    ]
    query_idx = query_idx[top_k]
    vec_idx = vec_idx[top_k]
    leaves = candidates["leaf"].to_numpy()[vec_idx]
    return pa.record_batch(
        {
            "query_id": query_ids[query_idx],
            "vec_id": ids[vec_idx],
            "leaf": leaves,
            "score": scores[top_k],
        }
    )
