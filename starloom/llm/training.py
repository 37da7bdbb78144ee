"""Bounded sampling of labelled texts, and logistic regression training on those samples.

Sampling is hash-based, so it is independent of partitioning and deterministic across task retries.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    create_map,
    length,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from starloom.llm.frames import text_or_empty
from starloom.sources.staging import materialize

MAX_CLASSES = 1000
MAX_ITERATIONS = 300
# Samples are bounded, so a fixed number of tasks is enough for any corpus size.
_SAMPLE_TASKS = 8


def uniform_hash(*columns: str) -> Column:
    """Hash the column values to a deterministic, uniformly distributed number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def sample_by_hash(
    df: DataFrame, column: str, sample_size: int, approx_distinct: int
) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest hash of ``column``.

    ``approx_distinct`` is the estimated number of distinct values. Rows are prefiltered so that the amount
    of data collected by the limit does not grow with the number of partitions.
    """
    candidates_df = df.filter(
        uniform_hash(column) < (2 * sample_size + 100) / max(approx_distinct, 1)
    )
    return candidates_df.orderBy(uniform_hash(column), column).limit(sample_size)


def labelled_texts(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str,
    max_rows: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return the documents' ``text`` and ``label`` for a uniform sample of at most ``max_rows`` labelled ids.

    Null ids and labels other than 0 and 1 are ignored. An id with both labels gets 1. The texts are not shuffled.
    """
    valid_df = labels_df.select(
        col(id_col).alias("id"), col(label_col).try_cast("int").alias("label")
    )
    valid_df = valid_df.filter("id IS NOT NULL AND label IN (0, 1)")
    id_count = valid_df.agg(approx_count_distinct("id")).first()[0]
    sample_df = sample_by_hash(
        valid_df.groupBy("id").agg(F.max("label").alias("label")),
        "id",
        max_rows,
        id_count,
    )
    texts_df = docs_df.select(
        col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    return texts_df.join(broadcast(materialize(sample_df)), "id").select(
        "text", "label"
    )


def balanced_sample(examples_df: DataFrame, max_rows: int, max_chars: int) -> DataFrame:
    """Return a materialized, stratified sample of distinct ``text`` and ``label`` rows.

    Labels are interleaved, each up to an equal share of ``max_rows``, so rare labels stay represented.
    The ``turn`` column gives the sampling order. Sampling also stops once the texts total ``max_chars``
    characters; texts are never truncated.
    """
    label_counts = (
        examples_df.groupBy("label")
        .agg(approx_count_distinct("text"))
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(label_counts) > MAX_CLASSES:
        raise ValueError(f"A classifier takes at most {MAX_CLASSES} different labels.")
    if not label_counts:
        return examples_df.limit(0).withColumn("turn", lit(0.0))
    count_by_label = create_map(
        *(lit(value) for pair in label_counts for value in pair)
    )
    ranked_df = examples_df.withColumn(
        "turn", uniform_hash("text", "label") * count_by_label[col("label")]
    )
    sample_df = materialize(
        ranked_df.filter(col("turn") < max_rows / len(label_counts))
        .distinct()
        .coalesce(_SAMPLE_TASKS)
    )

    ranked_lengths = (
        sample_df.select("turn", length("text").alias("chars"))
        .orderBy("turn")
        .limit(max_rows)
        .toArrow()
    )
    char_counts = ranked_lengths["chars"].to_numpy()
    cutoff = (
        ranked_lengths["turn"]
        .to_numpy()[np.cumsum(char_counts) - char_counts < max_chars]
        .max(initial=0.0)
    )
    return sample_df.filter(col("turn") <= float(cutoff)).coalesce(_SAMPLE_TASKS)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_logistic(
    row_indices: np.ndarray,
    col_indices: np.ndarray,
    scales: np.ndarray,
    labels: np.ndarray,
    l1: float,
    l2: float,
    counts: np.ndarray | None = None,
    chunk_size: int | None = None,
) -> tuple[np.ndarray, float]:
    """Fit a regularized logistic regression by accelerated proximal gradient descent; return weights and intercept.

    Features are in sparse coordinate (COO) format: example ``row_indices[i]`` has feature ``col_indices[i]`` once,
    or ``counts[i]`` times, and each occurrence adds that feature's entry in ``scales`` to its value. The penalties
    are relative to the summed loss. A featureless pseudo-example with target 0.5 keeps the intercept finite when a
    class is missing. With ``chunk_size`` the three arrays are read in chunks, so they can be memory-mapped.
    """

    def sum_by_key(
        keys: np.ndarray, size: int, get_values: Callable[[slice], np.ndarray]
    ) -> np.ndarray:
        return sum(
            (np.bincount(keys[chunk], get_values(chunk), size) for chunk in chunks),
            np.zeros(size),
        )

    def compute_smooth_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, intercept = params[:-1], params[-1]
        sums = sum_by_key(
            row_indices,
            len(labels),
            lambda chunk: (weights * scales)[col_indices[chunk]] * counts[chunk],
        )
        margins = np.append(sums, 0.0) + intercept
        loss = (
            np.logaddexp(0, margins) - targets * margins
        ).sum() + l2 / 2 * weights @ weights
        return loss, sigmoid(margins) - targets

    def compute_weight_gradient(residuals: np.ndarray) -> np.ndarray:
        return (
            sum_by_key(
                col_indices,
                len(scales),
                lambda chunk: residuals[row_indices[chunk]] * counts[chunk],
            )
            * scales
        )

    targets = np.append(labels, 0.5)
    counts = np.ones(len(col_indices), np.float32) if counts is None else counts
    stride = chunk_size or max(len(col_indices), 1)
    chunks = [
        slice(start, start + stride) for start in range(0, len(col_indices), stride)
    ]
    # Scale each coordinate's step by its inverse curvature, so rare features converge as fast as common ones.
    sum_squares = sum_by_key(
        col_indices, len(scales), lambda chunk: counts[chunk].astype(np.float32) ** 2
    )
    curvature = np.append(sum_squares * scales**2, len(targets)) / 4 + l2 + 1e-9
    l1_penalty = np.append(np.full(len(scales), l1), 0.0)
    current = lookahead = np.zeros(len(scales) + 1)
    step_size, momentum_steps = 1.0, 0
    for _ in range(MAX_ITERATIONS):
        loss, residuals = compute_smooth_loss(lookahead)
        gradient = np.append(
            compute_weight_gradient(residuals) + l2 * lookahead[:-1], residuals.sum()
        )
        while True:
            candidate = lookahead - step_size * gradient / curvature
            candidate = np.sign(candidate) * np.maximum(
                np.abs(candidate) - step_size * l1_penalty / curvature, 0
            )
            delta = candidate - lookahead
            if (
                compute_smooth_loss(candidate)[0]
                <= loss
                + gradient @ delta
                + curvature @ delta**2 / (2 * step_size)
                + 1e-9
            ):
                break
            step_size /= 2
        momentum_steps = (
            0 if (curvature * delta) @ (candidate - current) < 0 else momentum_steps + 1
        )
        current, lookahead, step_size = (
            candidate,
            candidate + momentum_steps / (momentum_steps + 3) * (candidate - current),
            step_size * 1.1,
        )
        if np.abs(delta).max() < 1e-6:
            break
    return current[:-1], float(current[-1])
