"""Detect benchmark contamination using size-partitioned MinHash containment search.

Jaccard similarity is uninformative for a short item in a long document, so the metric is containment:
the fraction of the item's distinct word shingles that appear in the document.

1. Partition items by shingle count, in powers of two. Each item gets a bottom-k MinHash signature, where
   k exceeds the number of shingles that the partition's largest item could miss at the threshold.
2. Sketch each document for the partitions whose items it is long enough to contain. The sketch keeps every
   hash up to the maximum in those signatures, so it grows with the text and long documents lose no recall.
3. Select a pair as a candidate if the signature hashes missing from the sketch do not exceed the item's
   total allowed misses. This filter has no false negatives.
4. Verify candidates against the actual shingles rather than their hashes.

Only built-in Spark functions are used. The corpus is shingled during the scan and is not shuffled as
long as the benchmark and the candidates are small enough to broadcast.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from starloom.llm.frames import (
    attach,
    broadcast_if_small,
    materialize_and_count,
    row_key,
    text_or_empty,
)
from starloom.operators.joins import enrich
from starloom.operators.rows import union_all
from starloom.sources.staging import materialize

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Signature hashes beyond the allowed misses. Requiring two stops a single common phrase from producing a candidate.
_REQUIRED_HITS = 2
_NARROW_BYTES = 64


def find_contamination(
    docs: DataFrame,
    benchmark_df: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find pairs of a document and a benchmark item (``item_id``, ``text``) with containment >= ``threshold``.

    Returns the document id, ``item_id``, ``shared_shingles``, ``item_shingles`` and ``containment``. Words are
    lowercased runs of letters and digits. An item shorter than ``shingle_words`` is a single shingle and must
    match in full. Texts that are null or have no words never match. Ids may be null or duplicated: each
    distinct (id, text) is evaluated independently, and duplicate rows yield their pair once. Texts are never
    truncated. If either input is empty, so is the result. Other columns are ignored, regardless of their names.
    """
    return _find_contaminated_pairs(
        docs, benchmark_df, threshold, shingle_words, id_col, text_col
    ).select(
        col("key.id").alias(id_col),
        col("item.id").alias("item_id"),
        col("shared").alias("shared_shingles"),
        col("size").cast("long").alias("item_shingles"),
        (col("shared") / col("size")).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark_df: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop documents flagged by ``find_contamination``, preserving all columns and duplicates of the other rows."""
    contaminated_df, row_count = materialize_and_count(
        _find_contaminated_pairs(
            docs, benchmark_df, threshold, shingle_words, id_col, text_col
        )
        .select("key")
        .distinct()
    )
    return attach(
        docs,
        row_key(id_col, text_col),
        broadcast_if_small(contaminated_df, row_count),
        "anti",
    )


def _find_contaminated_pairs(
    docs: DataFrame,
    benchmark_df: DataFrame,
    threshold: float,
    width: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return ``key``, ``item``, ``size``, ``needed`` and ``shared`` for every verified pair."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts_df = docs.select(
        row_key(id_col, text_col).alias("key"), text_or_empty(text_col).alias("text")
    )
    index_df = materialize(_build_item_index(benchmark_df, threshold, width))
    # Collect one row per shingle width and power-of-two size partition.
    partitions = (
        index_df.groupBy("width", "upper")
        .agg(
            F.min("needed").alias("needed"),
            F.max(array_max("signature")).alias("ceiling"),
            F.sum(size("signature")).alias("hashes"),
            # Long words produce wide rows, which count as several rows in the broadcast size estimate.
            F.sum(
                greatest(
                    "size", octet_length(array_join("shingles", "")) / _NARROW_BYTES
                )
            ).alias("shingles"),
        )
        .collect()
    )
    widths = sorted({partition.width for partition in partitions}) or [width]
    candidates_df, candidate_count = materialize_and_count(
        _candidates(texts_df, index_df, partitions, widths)
    )

    candidate_docs_df = texts_df.join(
        broadcast_if_small(candidates_df.select("key"), candidate_count), "key", "semi"
    )
    doc_shingles_df = union_all(
        _explode_shingles(candidate_docs_df, width).select(
            "key", concat_ws(" ", *_shingle_word_columns(width)).alias("shingle")
        )
        for width in widths
    )
    item_shingles_df = index_df.select(
        "item", "size", "needed", explode("shingles").alias("shingle")
    )
    item_shingles_df = broadcast_if_small(
        item_shingles_df, sum(partition.shingles for partition in partitions)
    )
    shared_shingles_df = doc_shingles_df.join(
        item_shingles_df.select("shingle"), "shingle", "semi"
    ).distinct()
    matches_df = enrich(
        candidates_df.join(item_shingles_df, "item"),
        shared_shingles_df,
        ["key", "shingle"],
        "semi",
    )
    return (
        matches_df.groupBy("key", "item", "size", "needed")
        .agg(count("*").alias("shared"))
        .filter("shared >= needed")
    )


def _build_item_index(
    benchmark_df: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Compute each item's shingles, required matches (``needed``), partition size bound (``upper``) and signature."""

    def get_min_matches(size_col: str) -> Column:
        return ceil(col(size_col) * lit(threshold).cast("decimal(13, 12)")).cast("int")

    def hash_shingle(shingle: Column) -> Column:
        # xxhash64 skips nulls, so a short item hashes the same as the matching words in a document.
        return xxhash64(*(get(split(shingle, " "), i) for i in range(width)))

    words_df = benchmark_df.select(
        row_key("item_id", "text").alias("item"),
        _words(text_or_empty("text")).alias("words"),
    )
    words_df = (
        words_df.filter("size(words) > 0")
        .distinct()
        .withColumn("width", least(size("words"), lit(width)))
    )
    shingles_expr = "transform(sequence(1, size(words) - width + 1), at -> array_join(slice(words, at, width), ' '))"
    shingles_df = words_df.select(
        "item", "width", array_distinct(expr(shingles_expr)).alias("shingles")
    )
    shingles_df = shingles_df.withColumn("size", size("shingles")).withColumn(
        "upper", expr("int(pow(2, ceil(log2(size))))")
    )
    signature_length = col("upper") - get_min_matches("upper") + _REQUIRED_HITS
    signature = F.slice(
        sort_array(transform("shingles", hash_shingle)), 1, signature_length
    )
    return shingles_df.withColumns(
        {"needed": get_min_matches("size"), "signature": signature}
    )


def _candidates(
    texts_df: DataFrame, index_df: DataFrame, partitions: list[Row], widths: list[int]
) -> DataFrame:
    sketches_df = union_all(
        _build_sketches(
            texts_df,
            width,
            [partition for partition in partitions if partition.width == width],
        )
        for width in widths
    )
    signatures_df = index_df.selectExpr(
        "item",
        "size(signature) - (size - needed) AS hits",
        "explode(signature) AS hash",
    )
    matches_df = sketches_df.join(
        broadcast_if_small(
            signatures_df, sum(partition.hashes for partition in partitions)
        ),
        "hash",
    )
    match_counts_df = matches_df.groupBy("key", "item", "hits").agg(
        size(collect_set("hash")).alias("found")
    )
    return match_counts_df.filter("found >= hits").select("key", "item")


def _build_sketches(
    texts_df: DataFrame, width: int, partitions: list[Row]
) -> DataFrame:
    """Return each document's hashes up to the maximum signature hash of the partitions it is long enough to match."""
    shingle_count = size("words") - width + 1
    null_long = lit(None).cast("long")
    max_hashes = (
        when(shingle_count >= partition.needed, partition.ceiling)
        for partition in partitions
    )
    shingles_df = _explode_shingles(
        texts_df, width, ceiling=greatest(null_long, null_long, *max_hashes)
    )
    hashes_df = shingles_df.select(
        "key", "ceiling", xxhash64(*_shingle_word_columns(width)).alias("hash")
    )
    return hashes_df.filter(coalesce(col("hash") <= col("ceiling"), lit(False))).drop(
        "ceiling"
    )


def _explode_shingles(
    texts_df: DataFrame, width: int, **doc_columns: Column
) -> DataFrame:
    """Explode to one row per shingle, with the document's ``words`` and the shingle's start index (``place``).

    Unlike a higher-order function, this stays in whole-stage codegen, which does not copy the words for each row.
    """
    words_df = texts_df.select("key", _words(col("text")).alias("words")).withColumns(
        doc_columns
    )
    last_start = size("words") - width
    return words_df.withColumn(
        "place", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )


def _shingle_word_columns(width: int) -> list[Column]:
    return [col("words")[col("place") + offset] for offset in range(width)]


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)
