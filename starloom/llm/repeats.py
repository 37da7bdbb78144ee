"""Suffix-array deduplication: remove every passage that occurs more than once in the corpus.

A suffix array of the whole corpus would not fit on one machine, so it is built in distributed buckets:

1. A suffix's bucket is the minimum hash of the shorter n-grams (*anchors*) in its first ``length`` bytes.
   Suffixes with the same prefix therefore share a bucket, as do most adjacent suffixes in a text,
   which are shuffled together as one *segment*.
2. Only hashes are shuffled at first. A bucket whose anchor occurs once cannot contain a repeat, so the
   bytes of most segments are never shuffled.
3. Each remaining bucket is deep-shallow sorted. Suffixes with equal first ``length`` bytes are the repeats.
4. An oversized bucket is salted into parts that are sorted separately. Each part forwards one suffix per
   distinct substring to the next level, where longer anchors redistribute them across new buckets.

Hashes are only used for bucketing. Equality is checked on the bytes, so the result is exact.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from starloom.llm.arrays import (
    ngram_hashes,
    concat_ranges,
    run_bounds,
    rebatch_by_key,
    sliding_window_argmin,
)
from starloom.llm.frames import (
    attach,
    utf8_bytes,
    make_arrow_udf,
    releasing_shuffles,
    row_key,
    temp_column_name,
    distribute_library,
)
from starloom.llm.suffix_sort import suffix_ranks
from starloom.operators.joins import enrich
from starloom.operators.rows import spread, union_all
from starloom.sources.staging import materialize, materialize_with_metrics

# Number of suffixes hashed (within one text) and sorted (across several buckets) per batch.
_HASH_BATCH_SIZE = 1 << 14
_SORT_BATCH_SIZE = 1 << 15
_TEXT_BATCH_SIZE = 500


def remove_repeats(
    docs: DataFrame,
    length: int = 200,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    whole_characters: bool = False,
    bucket_bytes: int = 1 << 15,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once in the corpus.

    Adds ``spans``, the maximal removed byte ranges as ``start`` and exclusive ``end`` in the UTF-8 text, and
    ``kept``, the remaining bytes. All occurrences are removed, including the first. They may overlap or be in
    the same document, but never cross documents. With ``whole_characters``, spans are extended to character
    boundaries, so ``kept`` is valid UTF-8. ``bucket_bytes`` is the approximate maximum number of bytes of one
    bucket that are sorted together; it does not affect the result.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Ids may be null or duplicated.
    Each row counts as an occurrence, so duplicate rows all have their text removed. Long texts are processed
    in chunks without truncation. Other columns are preserved, except that existing ``spans`` or ``kept``
    columns are overwritten. Empty input produces empty output.
    """
    spark = docs.sparkSession
    distribute_library(spark)
    key = row_key(id_col, text_col)
    text = utf8_bytes(text_col)
    texts = docs.select(
        key.alias("key"), lit(0).cast("long").alias("base"), text.alias("text")
    )
    temp_col = temp_column_name()
    with releasing_shuffles(spark):
        # Each part must contain several suffixes, or forwarding one per part would never shrink a bucket.
        spans = _find_repeated_spans(texts, length, max(bucket_bytes, 16 * length))
        spans_by_doc = materialize(
            spans.groupBy("key").agg(flatten(collect_list(array("start", "end"))))
        )

    remove_spans_udf = make_arrow_udf(
        spark,
        partial(_remove_spans, whole_characters=whole_characters),
        "spans array<struct<start: long, end: long>>, kept binary",
    )
    joined = attach(docs, key, spans_by_doc.toDF("key", temp_col))
    joined = joined.withColumn(
        temp_col, remove_spans_udf(when(isnotnull(temp_col), text), temp_col)
    )
    return joined.withColumns(
        {"spans": col(temp_col).spans, "kept": coalesce(col(temp_col).kept, text)}
    ).drop(temp_col)


def _find_repeated_spans(texts: DataFrame, length: int, bucket_bytes: int) -> DataFrame:
    """Return possibly overlapping byte ranges (``key``, ``start``, ``end``) that together cover all repeats."""
    key_ddl = f"key {texts.schema['key'].dataType.simpleString()}"
    anchor_slack, spans_by_level = 2 * length // 3, []
    for seed in count():
        segments = materialize(
            texts.mapInArrow(
                partial(
                    _list_segments,
                    length=length,
                    anchor=length - anchor_slack,
                    seed=seed,
                ),
                f"{key_ddl}, base long, bucket long, start int, suffixes int, recurs boolean",
            )
        )
        candidates, metrics = _find_candidate_segments(segments, length, bucket_bytes)
        if metrics["copies"] > 1:
            texts = texts.dropDuplicates(["key", "base"])
        segment_texts = texts.join(candidates, ["key", "base"]).mapInArrow(
            partial(_extract_segment_bytes, length=length),
            f"{key_ddl}, copies long, bucket long, parts long, start long, text binary",
        )
        salt = pmod(xxhash64("key", "start", lit(seed)), "parts")
        partitioned = spread(
            segment_texts.withColumn("bucket", xxhash64("bucket", salt)), ["bucket"]
        )
        level_result = materialize(
            partitioned.sortWithinPartitions("bucket").mapInArrow(
                partial(_sort_buckets, length=length),
                f"{key_ddl}, start long, end long, text binary",
            )
        )
        spans_by_level.append(level_result.filter("text IS NULL").drop("text"))
        if metrics["parts"] <= 1:
            return union_all(spans_by_level)
        texts = level_result.filter("text IS NOT NULL").selectExpr(
            "key", "start AS base", "text"
        )
        anchor_slack //= 8


def _find_candidate_segments(
    segments: DataFrame, length: int, bucket_bytes: int
) -> tuple[DataFrame, dict]:
    """Return each text's segments with a repeated anchor, plus the max ``parts`` per bucket and ``copies`` per row."""
    bucket_stats = segments.groupBy("bucket").agg(
        F.sum(col("recurs").cast("int") + 1).alias("anchors"),
        ceil(F.sum(col("suffixes") + length - 1) / bucket_bytes).alias("parts"),
    )
    candidates = enrich(
        segments, bucket_stats.filter("anchors > 1").drop("anchors"), "bucket", "inner"
    )
    candidates_by_text = candidates.groupBy("key", "base").agg(
        collect_set(struct("bucket", "parts", "start", "suffixes")).alias("stretches"),
        F.count("*").alias("listed"),
    )
    return materialize_with_metrics(
        candidates_by_text.selectExpr(
            "key", "base", "stretches", "listed DIV size(stretches) AS copies"
        ),
        parts=coalesce(F.max(array_max("stretches.parts")), lit(0)),
        copies=coalesce(F.max("copies"), lit(0)),
    )


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(offset, _TEXT_BATCH_SIZE)
            for offset in range(0, len(batch), _TEXT_BATCH_SIZE)
        )


def _list_segments(
    batches: Iterable[pa.RecordBatch], length: int, anchor: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of suffixes in the same bucket; ``recurs`` is true if the anchor repeats within the run."""
    for batch in _slice_batches(batches):
        segments = []
        for row, text in enumerate(batch["text"].to_pylist()):
            data = np.frombuffer(text, np.uint8)
            for offset in range(0, len(data) - length + 1, _HASH_BATCH_SIZE):
                hashes = ngram_hashes(
                    data[offset : offset + _HASH_BATCH_SIZE + length - 1], anchor, seed
                )
                anchor_positions = sliding_window_argmin(hashes, length - anchor + 1)
                buckets = hashes.view(np.int64)[anchor_positions]
                first, end = run_bounds(buckets)
                anchor_repeats = anchor_positions[first] != anchor_positions[end - 1]
                segments.append(
                    (
                        np.full(len(first), row),
                        buckets[first],
                        offset + first,
                        end - first,
                        anchor_repeats,
                    )
                )
        if segments:
            row, bucket, start, suffix_counts, anchor_repeats = map(
                np.concatenate, zip(*segments, strict=True)
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row),
                    "base": batch["base"].take(row),
                    "bucket": bucket,
                    "start": start.astype(np.int32),
                    "suffixes": suffix_counts.astype(np.int32),
                    "recurs": anchor_repeats,
                }
            )


def _extract_segment_bytes(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per candidate segment, including its bytes."""
    for batch in _slice_batches(batches):
        texts, row = (
            batch["text"].to_pylist(),
            batch["stretches"].value_parent_indices().to_numpy(),
        )
        bucket, parts, start, suffix_counts = (
            field.to_numpy() for field in batch["stretches"].flatten().flatten()
        )
        bounds = zip(
            row.tolist(),
            start.tolist(),
            (start + suffix_counts + length - 1).tolist(),
            strict=True,
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(row),
                "copies": batch["copies"].take(row),
                "bucket": bucket,
                "parts": parts,
                "start": batch["base"].to_numpy()[row] + start,
                "text": pa.array(
                    [texts[index][first:end] for index, first, end in bounds],
                    pa.binary(),
                ),
            }
        )


def _sort_buckets(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "bucket"):
        first, end = run_bounds(batch["bucket"].to_numpy())
        suffix_counts = np.diff(_offsets(batch["text"])) - length + 1
        for low, high in zip(
            *run_bounds(np.cumsum(suffix_counts)[first] // _SORT_BATCH_SIZE),
            strict=True,
        ):
            yield from _find_repeats(
                batch.slice(first[low], end[high - 1] - first[low]), length
            )


def _find_repeats(segments: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """Yield the repeated ranges in complete buckets (null ``text``), then ranges for the next level (with ``text``)."""
    encoded = segments["text"].dictionary_encode()
    unique_texts = encoded.dictionary
    row_text_ids = encoded.indices.to_numpy()
    first_row = np.unique(row_text_ids, return_index=True)[1]
    copies = np.bincount(row_text_ids, segments["copies"].to_numpy())

    data = np.frombuffer(unique_texts.buffers()[2], np.uint8)
    offsets = _offsets(unique_texts)
    sizes = np.diff(offsets) - length + 1
    starts = concat_ranges(offsets[:-1], sizes)
    suffix_text_ids = np.repeat(np.arange(len(unique_texts)), sizes)
    bucket_sizes = np.add.reduceat(
        sizes, run_bounds(segments["bucket"].to_numpy()[first_row])[0]
    )
    ranks = suffix_ranks(data, starts, bucket_sizes, length)

    def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text id and byte range in ``data`` of each run of suffixes selected by ``mask``."""
        first, end = run_bounds(2 * suffix_text_ids + mask)
        first, end = first[mask[first]], end[mask[first]]
        return suffix_text_ids[first], starts[first], starts[end - 1] + length

    def to_document_spans(
        row: np.ndarray, first: np.ndarray, end: np.ndarray, text: pa.Array
    ) -> pa.RecordBatch:
        shift = segments["start"].to_numpy()[row] - offsets[row_text_ids[row]]
        key = segments["key"].take(row)
        return pa.record_batch(
            {"key": key, "start": first + shift, "end": end + shift, "text": text}
        )

    text_ids, first, end = find_runs(
        np.bincount(ranks, copies[suffix_text_ids])[ranks] > 1
    )
    runs_per_text = np.bincount(text_ids, minlength=len(unique_texts))
    run_indices = concat_ranges(
        (np.cumsum(runs_per_text) - runs_per_text)[row_text_ids],
        runs_per_text[row_text_ids],
    )
    row = np.repeat(np.arange(len(segments)), runs_per_text[row_text_ids])
    yield to_document_spans(
        row, first[run_indices], end[run_indices], pa.nulls(len(row), pa.binary())
    )

    is_oversized = segments["parts"].to_numpy()[first_row] > 1
    if is_oversized.any():
        is_representative = np.zeros(len(ranks), bool)
        is_representative[np.unique(ranks, return_index=True)[1]] = True
        text_ids, first, end = find_runs(
            is_representative & is_oversized[suffix_text_ids]
        )
        next_level_texts = [
            data[low:high].tobytes() for low, high in zip(first, end, strict=True)
        ]
        yield to_document_spans(
            first_row[text_ids], first, end, pa.array(next_level_texts, pa.binary())
        )


def _offsets(values: pa.BinaryArray) -> np.ndarray:
    """Return each value's start offset in the array's data buffer, followed by the last value's end offset."""
    return np.frombuffer(
        values.buffers()[1], np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)


def _remove_spans(
    text: bytes | None, bounds: list[int] | None, whole_characters: bool
) -> tuple[list, bytes | None]:
    """Merge ranges, given as alternating starts and ends, into maximal spans and remove them from the text."""
    if bounds is None:
        return [], None
    spans = []
    for start, end in sorted(zip(bounds[::2], bounds[1::2], strict=True)):
        while whole_characters and start > 0 and text[start] & 0xC0 == 0x80:
            start -= 1
        while whole_characters and end < len(text) and text[end] & 0xC0 == 0x80:
            end += 1
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], end))
        else:
            spans.append((start, end))
    edges = [0, *(edge for span in spans for edge in span), len(text)]
    return spans, b"".join(
        text[start:end] for start, end in zip(edges[::2], edges[1::2], strict=True)
    )
