"""An exact edit-distance join that avoids comparing all pairs of strings in a block.

Each string is split into segments. ``k`` edits affect at most ``k`` segments, so two strings within
``k`` edits are equal after removing some ``k`` segments from the shorter one and the corresponding
substrings from the other. Each deletion pattern yields a signature, and only strings that share a
signature are compared. This extends the partition filter of Li et al., "Pass-Join" (2011), to more
than ``k + 1`` segments.
"""

from collections.abc import Iterable, Mapping
from itertools import accumulate, combinations, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    length,
    levenshtein,
    lit,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from starloom.functions.columns import all_of, sum_of
from starloom.operators.joins import enrich
from starloom.operators.rows import spread, estimate_task_count
from starloom.schemas import INT, schema_of
from starloom.sources.staging import materialize
from starloom.sources.tables import create_local_df

# Maps minimum block size to segments kept per signature, largest size first. More segments produce
# more signatures per string, but each covers more of the string and yields fewer false positives.
KEPT_SEGMENTS_BY_BLOCK_SIZE = {20_000: 6, 500: 3, 0: 1}
# Blocks with fewer strings than this have their signatures matched in the task that generates them.
LARGE_BLOCK_THRESHOLD = 20_000
# In-memory signature bytes per stored byte of input text.
_SIGNATURE_EXPANSION_FACTOR = 200


def _build_deletion_patterns(
    spark: SparkSession, segment_counts: Iterable[int], max_edits: int
) -> DataFrame:
    """Enumerate combinations of ``removed`` segments and their length deltas (``growth``) for each segment count."""
    delta_combinations = [
        deltas
        for deltas in product(range(-max_edits, max_edits + 1), repeat=max_edits)
        if sum(map(abs, deltas)) <= max_edits and sum(deltas) >= 0
    ]
    patterns = {}
    for num_segments in segment_counts:
        for removed, deltas in product(
            combinations(range(num_segments), max_edits),
            sorted(delta_combinations, key=any),
        ):
            # Nothing remains between adjacent removed segments, so only their combined delta affects the signature.
            shifts = (
                shift
                for segment, shift in zip(removed, accumulate(deltas), strict=True)
                if segment + 1 not in removed
            )
            patterns.setdefault(
                (num_segments, removed, *shifts),
                {"pieces": num_segments, "removed": removed, "growth": deltas},
            )
    return create_local_df(
        spark,
        list(patterns.values()),
        schema_of(pieces=INT, removed=ArrayType(INT), growth=ArrayType(INT)),
    )


def _generate_signatures(
    texts_df: DataFrame, max_edits: int, kept_segments: Mapping[int, int]
) -> DataFrame:
    """Return ``block``, ``id``, ``signature`` and ``own``, which marks signatures built as the shorter string of a pair."""
    segments_by_block_size = {
        min_size: num_kept + max_edits for min_size, num_kept in kept_segments.items()
    }
    num_segments = coalesce(
        *(
            when(col("block_size") >= min_size, count)
            for min_size, count in segments_by_block_size.items()
        )
    )
    removed, deltas = (
        [col(name)[index] for index in range(max_edits)]
        for name in ("removed", "growth")
    )

    def get_segment_start(segment: Column) -> Column:
        """Return the segment's start offset in the shorter string, whose length is ``base``."""
        return (col("base") * segment / col("pieces")).cast("int")

    # Extract the substrings between removed segments, each shifted by the preceding length deltas.
    starts = [lit(0), *(get_segment_start(segment + 1) for segment in removed)]
    ends = [*map(get_segment_start, removed), col("base")]
    substrings = [
        substring("text", start + shift + 1, end - start)
        for start, end, shift in zip(
            starts, ends, accumulate(deltas, initial=lit(0)), strict=True
        )
    ]
    # Safe to broadcast: the number of patterns depends only on the arguments, not on the data.
    patterns_df = broadcast(
        _build_deletion_patterns(
            texts_df.sparkSession, set(segments_by_block_size.values()), max_edits
        )
    )
    return (
        texts_df.withColumns({"pieces": num_segments, "length": length("text")})
        .join(patterns_df, "pieces")
        .withColumn("base", col("length") - sum_of(deltas))
        .filter("base >= 0")
        .select(
            "block",
            "id",
            xxhash64("block", "base", *removed, *substrings).alias("signature"),
            all_of(delta == 0 for delta in deltas).alias("own"),
        )
    )


def find_similar_pairs(
    texts_df: DataFrame,
    max_edits: int,
    kept_segments: Mapping[int, int] = KEPT_SEGMENTS_BY_BLOCK_SIZE,
    large_block: int = LARGE_BLOCK_THRESHOLD,
) -> DataFrame:
    """Return all ID pairs ``a < b`` in the same block whose strings are within ``max_edits``, with their ``distance``.

    ``texts_df`` must be materialized and hold distinct ``block`` and ``text`` pairs, each with a unique
    ``id``. An edit inserts, deletes or substitutes one code point. Signatures are shuffled only for
    large blocks, as IDs and hashes.
    """
    if max_edits < 1:
        raise ValueError("max_edits must be at least 1")
    block_sizes_df = (
        texts_df.groupBy("block")
        .agg(F.count("*").alias("block_size"))
        .filter("block_size > 1")
    )
    sized_texts_df = enrich(texts_df, materialize(block_sizes_df), "block", "inner")
    is_large_block = col("block_size") >= large_block
    small_blocks_df = spread(
        sized_texts_df.filter(~is_large_block),
        ["block"],
        estimate_task_count(texts_df, _SIGNATURE_EXPANSION_FACTOR),
    )
    small_block_pairs_df = (
        _generate_signatures(small_blocks_df, max_edits, kept_segments)
        .groupBy("signature", "block")
        .agg(
            collect_set("id").alias("ids"),
            collect_set(when(col("own"), col("id"))).alias("owners"),
        )
        .filter("size(ids) > 1")
        .selectExpr("explode(ids) AS id", "owners")
        .selectExpr("id", "explode(owners) AS other")
    )
    signatures_df = _generate_signatures(
        spread(sized_texts_df.filter(is_large_block), ["id"]), max_edits, kept_segments
    )
    base_signatures_df = signatures_df.filter("own").selectExpr(
        "signature", "id AS other"
    )
    candidates_df = (
        signatures_df.join(base_signatures_df, "signature")
        .select("id", "other")
        .union(small_block_pairs_df)
        .filter("id != other")
        .selectExpr("least(id, other) AS a", "greatest(id, other) AS b")
        .distinct()
    )
    for side in ("a", "b"):
        candidates_df = enrich(
            candidates_df,
            texts_df.select("id", "text").toDF(side, f"text_{side}"),
            side,
            "inner",
        )
    # levenshtein exits early and returns -1 when the distance exceeds the threshold.
    distance = levenshtein("text_a", "text_b", max_edits)
    return candidates_df.select("a", "b", distance.alias("distance")).filter(
        "distance >= 0"
    )
