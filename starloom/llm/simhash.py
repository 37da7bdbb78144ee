"""Near-duplicate detection with SimHash (Charikar, 2002) and pigeonhole blocking (Manku et al., 2007).

Split 64 bits into ``b`` blocks. Two fingerprints that differ in at most ``d`` bits match on ``b - d`` whole
blocks, so a self-join on every combination of that many blocks finds the pair. Identical fingerprints are
deduplicated first, and the join emits a spanning forest of the matches rather than all pairs.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, repeat
from math import comb, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from starloom.llm.arrays import rebatch_by_key
from starloom.llm.frames import (
    attach,
    utf8_bytes,
    materialize_and_count,
    make_arrow_udf,
    releasing_shuffles,
    row_key,
    temp_column_name,
    distribute_library,
)
from starloom.operators.components import connected_components
from starloom.operators.joins import enrich
from starloom.sources.staging import materialize, materialize_with_metrics

BITS = 64
HASH_SEED = 42
# More blocks give longer join keys but more block combinations, each of which shuffles all fingerprints once.
MAX_CHOICES = 256
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a UTF-8 text as a signed 64-bit integer.

    Words are split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes, including duplicates. A text with fewer than ``shingle_words``
    words is treated as one shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(width)), strict=False),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1).tobytes(),
        "little",
        signed=True,
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's id, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are linked if they differ in at most ``max_distance`` bits, and grouping is transitive. Null,
    empty and blank texts have fingerprint 0 and are linked normally. Rows that share an id are fingerprinted
    independently. Rows with null ids are linked too, but ``component_id`` is null only if every id in the
    component is null. Long texts are not truncated, and tied bits are 0. Empty input produces empty output.
    Other columns are ignored, regardless of their names.
    """
    groups = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_col, text_col
    )
    return groups.select(
        col("key.id").alias(id_col),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the row with the minimum id in each of the ``near_duplicate_groups``, preserving all columns.

    Ties on id are broken by the hash of the text, and duplicate rows are reduced to one copy.
    """
    groups = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_col, text_col
    )
    representatives, metrics = materialize_with_metrics(
        groups.filter("key = leader").groupBy("key").count(),
        repeated=count_if(col("count") > 1),
    )
    key = row_key(id_col, text_col)
    key_col = temp_column_name()
    result = attach(docs, key, representatives.select("key"), "semi")
    return (
        result.withColumn(key_col, key).dropDuplicates([key_col]).drop(key_col)
        if metrics["repeated"]
        else result
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader``, the minimum key in its component."""
    spark = docs.sparkSession
    simhash_udf = make_arrow_udf(
        spark, partial(fingerprint, shingle_words=shingle_words), "long"
    )
    with releasing_shuffles(spark):
        hashed = materialize(
            docs.select(
                row_key(id_col, text_col).alias("key"),
                simhash_udf(utf8_bytes(text_col)).alias("fingerprint"),
            )
        )
        labelled = materialize(
            _with_component(
                hashed, hamming_components(hashed.select("fingerprint"), max_distance)
            )
        )
    sort_key = struct(isnull("key.id").alias("unnamed"), "key")
    representatives = labelled.groupBy("component").agg(
        F.min(sort_key).key.alias("leader")
    )
    return enrich(labelled, representatives, "component")


def hamming_components(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int = 1024
) -> DataFrame:
    """Return ``node`` and ``component`` for each ``fingerprint`` value that is connected to a smaller one.

    A bucket with more than ``bucket_rows`` fingerprints is salted into parts of about that size. Linking within
    each part connects most of a large near-duplicate cluster. Only fingerprints outside the bucket's largest
    component are then compared across parts, which loses no links and avoids a self-join of that cluster.
    """
    distribute_library(fingerprints.sparkSession)
    unique_fingerprints, num_fingerprints = materialize_and_count(
        fingerprints.distinct()
    )
    masks = array(
        *(
            lit(mask).cast("long")
            for mask in block_masks(num_fingerprints, max_distance)
        )
    )
    entries = unique_fingerprints.select("fingerprint", explode(masks).alias("mask"))
    entries = entries.selectExpr(
        "fingerprint", "xxhash64(mask, fingerprint & mask) AS bucket"
    )
    buckets = entries.groupBy("bucket").count().filter("count > 1")
    buckets = buckets.select("bucket", ceil(col("count") / bucket_rows).alias("parts"))
    salt = pmod(xxhash64("bucket", "fingerprint"), "parts")
    members, metrics = materialize_with_metrics(
        enrich(entries, buckets, "bucket", "inner").withColumn("part", salt),
        crowded=count_if(col("parts") > 1),
    )

    cells = members.selectExpr(
        "xxhash64(bucket, part) AS cell", "fingerprint"
    ).repartition("cell")
    find_edges = partial(_link_within_cells, max_distance=max_distance)
    components = connected_components(
        cells.sortWithinPartitions("cell").mapInArrow(find_edges, "a long, b long")
    )
    if not metrics["crowded"]:
        return components
    oversized_members = materialize(
        _with_component(members.filter("parts > 1"), components)
    )
    return connected_components(
        components.union(_link_across_parts(oversized_members, max_distance))
    )


def block_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``max_distance`` match on at least one.

    Uses the fewest blocks that give each mask more possible values than there are fingerprints (subject to
    ``MAX_CHOICES``), so random collisions grow linearly rather than quadratically with corpus size.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must lie between 0 and {BITS - 1}")
    blocks = max_distance + 1
    while (
        BITS * (1 - max_distance / blocks) < log2(num_fingerprints + 1)
        and comb(blocks + 1, max_distance) <= MAX_CHOICES
    ):
        blocks += 1
    single_block_masks = [
        sum(1 << bit for bit in range(block, BITS, blocks)) for block in range(blocks)
    ]
    masks = [
        sum(combination)
        for combination in combinations(single_block_masks, blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = enrich(df, components, {"fingerprint": "node"})
    return labelled.withColumn("component", coalesce("component", "fingerprint"))


def _link_within_cells(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Self-join sorted cells, verify Hamming distances, and emit an edge from each non-root row to its root."""
    for batch in rebatch_by_key(batches, "cell"):
        cells = batch["cell"].to_numpy()
        values = batch["fingerprint"].to_numpy()
        bits = values.view(np.uint64)
        cell_end = np.searchsorted(cells, cells, "right")
        roots = np.arange(len(batch))
        left = np.arange(len(batch))
        offset = 1
        while len(left := left[left + offset < cell_end[left]]):
            matches = left[
                np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
            ]
            roots = _union_roots(roots, matches, matches + offset)
            offset += 1
        is_non_root = values != values[roots]
        yield pa.record_batch(
            {"a": values[is_non_root], "b": values[roots[is_non_root]]}
        )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of each ``left`` and ``right`` pair and return every row's root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _link_across_parts(members: DataFrame, max_distance: int) -> DataFrame:
    """Return edges between components that share an oversized bucket."""
    component_sizes = members.groupBy("bucket", "component").count()
    largest = component_sizes.groupBy("bucket").agg(
        F.max(struct("count", "component")).component.alias("largest")
    )
    outside_largest = enrich(members, largest, "bucket").filter("component != largest")
    probes = outside_largest.selectExpr(
        "bucket",
        "explode(sequence(0L, parts - 1)) AS part",
        "fingerprint AS visitor",
        "component AS home",
    )
    is_match = (col("component") != col("home")) & (
        expr("bit_count(fingerprint ^ visitor)") <= max_distance
    )
    return enrich(
        probes, members, ["bucket", "part"], "inner", condition=is_match
    ).select("home", "component")
