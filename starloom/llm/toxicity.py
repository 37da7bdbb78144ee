"""Toxicity scores from a linear classifier over naive-Bayes-scaled character n-grams (Wang and Manning, 2012).

A feature is the count of an n-gram times its log-count ratio between toxic and clean texts. The
scaling reduces the regularization penalty on discriminative n-grams, and n-grams match inflected insults.
Counts, unlike binary features, distinguish repeated use of a stem from a single incidental mention.
"""

from dataclasses import dataclass
from itertools import pairwise
from tempfile import TemporaryFile
from typing import BinaryIO

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from starloom.llm.frames import utf8_bytes, make_arrow_udf
from starloom.llm.ngrams import CharNgrams
from starloom.llm.training import balanced_sample, fit_logistic, labelled_texts, sigmoid
from starloom.session import run_in_parallel
from starloom.sources.staging import materialize

NGRAMS = CharNgrams(shortest=4, longest=8, bits=22, within_words=True)
# Feature selection thresholds: an n-gram's minimum document frequency, G statistic between the
# classes (p = 0.001), and absolute log-count ratio.
MIN_TEXTS = 3
MIN_EVIDENCE = 10.83
MIN_RATIO = 0.7
# Counts are clipped at this value so that a text's length cannot outweigh its wording.
MAX_NGRAM_COUNT = 4

_ENTRY_DTYPE = np.dtype(
    [("row", np.int32), ("column", np.int32), ("count", np.float32)]
)


@dataclass(frozen=True)
class ToxicityModel:
    """Linear toxicity classifier. ``weights`` stores each hashed n-gram's coefficient times its log-count ratio."""

    ngrams: CharNgrams
    weights: np.ndarray
    intercept: float

    def probability(self, text: str) -> float:
        ngram_ids, counts = clipped_counts(self.ngrams, text)
        return float(sigmoid((self.weights[ngram_ids] * counts).sum() + self.intercept))


def clipped_counts(ngrams: CharNgrams, text: str) -> tuple[np.ndarray, np.ndarray]:
    ngram_ids, counts = ngrams.count(text)
    return ngram_ids, np.minimum(counts, MAX_NGRAM_COUNT)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_rows: int = 30_000,
    max_chars: int = 64_000_000,
    max_entries: int = 1_000_000,
    l1: float = 0.1,
    l2: float = 3.0,
) -> ToxicityModel:
    """Fit on a sample of at most ``max_rows`` labelled documents and about ``max_chars`` characters.

    Spark counts the n-grams of both classes, and all discriminative n-grams are fitted on the whole sample.
    The sparse feature matrix is spooled to a temporary file and read in batches of about ``max_entries``,
    which bounds memory use without limiting model size.
    Null ids and labels are ignored, null text is treated as empty, and duplicate texts count once.
    With no labels, every text scores 0.5; with only one class, every text scores as that class.
    """
    sample = balanced_sample(
        labelled_texts(docs, labels, label_col, max_rows, id_col, text_col),
        max_rows,
        max_chars,
    )
    spark = docs.sparkSession
    clean_stats, toxic_stats = run_in_parallel(
        spark,
        lambda: NGRAMS.document_frequencies(sample.filter("label = 0")),
        lambda: NGRAMS.document_frequencies(sample.filter("label = 1")),
    )
    features, ratios = log_count_ratios(*toxic_stats, *clean_stats)

    def vectorize(text: bytes) -> tuple[np.ndarray, np.ndarray]:
        ngram_ids, counts = clipped_counts(NGRAMS, text.decode(errors="replace"))
        feature_indices = np.searchsorted(features, ngram_ids)
        is_selected = np.append(features, -1)[feature_indices] == ngram_ids
        return feature_indices[is_selected].astype(np.int32), counts[
            is_selected
        ].astype(np.int8)

    vector = make_arrow_udf(
        spark, vectorize, "columns array<int>, counts array<tinyint>"
    )(utf8_bytes("text"))
    with TemporaryFile() as file:
        entries, targets = _spool_examples(
            sample.select("turn", "label", vector.alias("vector")), file, max_entries
        )
        rows, columns, counts = (entries[field] for field in _ENTRY_DTYPE.names)
        coefficients, intercept = fit_logistic(
            rows, columns, ratios, targets, l1, l2, counts, max_entries
        )
    weights = np.zeros(NGRAMS.size, np.float32)
    weights[features] = coefficients * ratios
    return ToxicityModel(NGRAMS, weights, intercept)


def _spool_examples(
    examples: DataFrame, file: BinaryIO, max_entries: int
) -> tuple[np.ndarray, np.ndarray]:
    """Write each ``vector`` to ``file`` and return the memory-mapped entries and the labels, ordered by ``turn``."""
    staged = materialize(examples)
    sizes = (
        staged.select("turn", size("vector.columns").alias("size"))
        .toArrow()
        .sort_by("turn")
    )
    sort_keys = sizes["turn"].to_numpy()
    batch_ids = np.cumsum(sizes["size"].to_numpy()) // max_entries
    labels = []
    for first, end in pairwise(
        [*sort_keys[np.unique(batch_ids, return_index=True)[1]].tolist(), np.inf]
    ):
        batch = (
            staged.filter((col("turn") >= first) & (col("turn") < end))
            .toArrow()
            .sort_by("turn")
        )
        columns, counts = batch["vector"].combine_chunks().flatten()
        entries = np.empty(len(columns.flatten()), _ENTRY_DTYPE)
        entries["row"] = columns.value_parent_indices().to_numpy() + len(labels)
        entries["column"], entries["count"] = (
            columns.flatten().to_numpy(),
            counts.flatten().to_numpy(),
        )
        file.write(entries.tobytes())
        labels += batch["label"].to_pylist()
    file.flush()
    # An empty file cannot be memory-mapped.
    return (
        np.memmap(file, _ENTRY_DTYPE, "r") if file.tell() else np.empty(0, _ENTRY_DTYPE)
    ), np.array(labels)


def log_count_ratios(
    toxic_freqs: np.ndarray, num_toxic: int, clean_freqs: np.ndarray, num_clean: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all discriminative features and their smoothed naive Bayes log-count ratios."""
    frequent = (toxic_freqs + clean_freqs >= MIN_TEXTS).nonzero()[0]
    if not (num_toxic and num_clean and len(frequent)):
        return frequent[:0], np.zeros(0)
    freqs = np.stack([toxic_freqs[frequent], clean_freqs[frequent]])
    class_sizes = np.array([[num_toxic], [num_clean]])
    g_statistic = np.zeros(len(frequent))
    for observed in (freqs, class_sizes - freqs):
        expected = observed.sum(axis=0) * class_sizes / class_sizes.sum()
        g_statistic += 2 * (
            observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-12))
        ).sum(axis=0)
    smoothed_probs = (freqs + 1) / (freqs + 1).sum(axis=1, keepdims=True)
    ratios = np.log(smoothed_probs[0] / smoothed_probs[1])
    selected = (
        (g_statistic >= MIN_EVIDENCE) & (np.abs(ratios) >= MIN_RATIO)
    ).nonzero()[0]
    return frequent[selected], ratios[selected]


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic.

    Null or empty text has no n-grams, so only the intercept contributes. Long texts are processed in chunks
    without truncation. Each row is scored only on its own text, so duplicates get the same score. Other
    columns are preserved, except that an existing ``score`` column is overwritten. Empty input produces
    empty output. No shuffle is required.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = make_arrow_udf(
        docs.sparkSession,
        lambda text: model_bc.value.probability(text.decode(errors="replace")),
        "double",
    )
    return docs.withColumn("score", score_udf(utf8_bytes(text_col)))
