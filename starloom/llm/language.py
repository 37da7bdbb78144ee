"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are trained with follow-the-regularised-leader (FTRL) and elastic-net penalties (McMahan et al.,
2013), which sets most of them to exactly zero. Temperature scaling, fitted on a held-out set, then
converts the logits to calibrated probabilities (Guo et al., 2017).
"""

from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starloom.llm.frames import (
    utf8_bytes,
    make_arrow_udf,
    temp_column_name,
    text_or_empty,
)
from starloom.llm.ngrams import CharNgrams
from starloom.llm.training import balanced_sample

UNDETERMINED = "und"
NGRAMS = CharNgrams(shortest=1, longest=3, bits=18)
# Augment each sampled text with one snippet of each length so the model also learns to classify short texts.
SNIPPET_CHARS = (12, 40)
# Also add a copy with an excerpt of a random text appended, at this length ratio, to teach the dominant language.
QUOTED_SHARE = 0.4
# Hold out every Nth sampled text per language for temperature calibration.
CALIBRATION_EVERY = 5

_LETTER = regex.compile(r"\p{L}")

Vector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader optimiser with per-coordinate learning rates and L1 and L2 penalties."""

    rate: float = 1.0
    smoothing: float = 0.05
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 2

    def fit(
        self, examples: list[tuple[Vector, int]], num_classes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train on ``examples`` and return the indices of features with nonzero weight and their per-class weights."""
        seen = np.zeros(NGRAMS.size, bool)
        for (features, _), _ in examples:
            seen[features] = True
        feature_to_row = np.cumsum(seen) - 1
        linear_acc, squared_acc = np.zeros((2, seen.sum(), num_classes), np.float32)
        for index in np.random.default_rng(0).permutation(self.epochs * len(examples)):
            (features, values), label = examples[index % len(examples)]
            active_rows = feature_to_row[features]
            linear = linear_acc.take(active_rows, axis=0)
            squared = squared_acc.take(active_rows, axis=0)
            weights = self._leader(linear, squared)
            errors = softmax(values @ weights)
            errors[label] -= 1
            gradient = np.outer(values, errors)
            squared_acc[active_rows] = new_squared = squared + gradient**2
            linear_acc[active_rows] = (
                linear
                + gradient
                - (np.sqrt(new_squared) - np.sqrt(squared)) / self.rate * weights
            )
        weights = self._leader(linear_acc, squared_acc)
        nonzero_mask = weights.any(axis=1)
        return seen.nonzero()[0][nonzero_mask], weights[nonzero_mask]

    def _leader(self, linear: np.ndarray, squared: np.ndarray) -> np.ndarray:
        """Solve for the weights that minimise the cumulative linearised loss plus the penalties."""
        return (np.clip(linear, -self.l1, self.l1) - linear) / (
            (self.smoothing + np.sqrt(squared)) / self.rate + self.l2
        )


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``row_of`` maps hashed n-grams to ``weights`` rows; unused ones map to all-zero row 0."""

    languages: tuple[str, ...]
    idf: np.ndarray
    row_of: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str) -> tuple[str, float]:
        if not self.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        features, values = tf_idf(text, self.idf)
        logits = values @ self.weights.take(self.row_of[features], axis=0)
        probabilities = softmax(logits.astype(np.float64) / self.temperature)
        return self.languages[probabilities.argmax()], float(probabilities.max())


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def tf_idf(text: str, idf: np.ndarray) -> Vector:
    """Return the text's feature indices and L2-normalised TF-IDF values, using sublinear term frequency."""
    features, counts = NGRAMS.count(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features, values / np.sqrt(values @ values)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises log loss, or return 1 if there are no examples.

    Labels are smoothed by a single pseudo-example; otherwise perfect predictions would drive the temperature to zero.
    """
    if not len(labels):
        return 1.0
    target_logit_sum = (
        logits[np.arange(len(labels)), labels].sum() * len(labels)
        + logits.mean(axis=1).sum()
    ) / (len(labels) + 1)
    low, high = 1e-2, 1e2
    for _ in range(40):
        mid = (low * high) ** 0.5
        is_overconfident = (softmax(logits / mid) * logits).sum() > target_logit_sum
        low, high = (mid, high) if is_overconfident else (low, mid)
    return high


def train_language_model(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    max_rows: int = 8_000,
    max_chars: int = 12_000_000,
    optimiser: Ftrl | None = None,
) -> LanguageModel:
    """Train a classifier on the labels in ``lang_col``. Document frequencies are computed over all labelled rows.

    The weights are fitted on a sample of at most ``max_rows`` distinct texts and about ``max_chars``
    characters, balanced across languages. Rows whose language is null or ``und``, or whose text has no
    letters, are ignored. If no rows remain, the model has no languages.
    """
    examples_df = docs.select(
        text_or_empty(text_col).alias("text"),
        col(lang_col).cast("string").alias("label"),
    )
    examples_df = examples_df.filter(
        (col("label") != UNDETERMINED) & col("text").rlike(_LETTER.pattern)
    )
    doc_frequencies, num_docs = NGRAMS.document_frequencies(examples_df)
    idf = (1 + np.log((1 + num_docs) / (1 + doc_frequencies))).astype(np.float32)

    sample = (
        balanced_sample(examples_df, max_rows, max_chars)
        .select("turn", "label", utf8_bytes("text"))
        .collect()
    )
    languages = tuple(sorted({row.label for row in sample}))
    train_set = []
    calibration_set = []
    language_counts = dict.fromkeys(languages, 0)
    rng = np.random.default_rng(0)
    for _, language, text_bytes in sorted(sample):
        language_counts[language] += 1
        split = (
            train_set
            if language_counts[language] % CALIBRATION_EVERY
            else calibration_set
        )
        other_bytes = sample[rng.integers(len(sample))][-1]
        for text in _augment_text(
            text_bytes.decode(errors="replace"),
            other_bytes.decode(errors="replace"),
            rng,
        ):
            features, values = tf_idf(text, idf)
            split.append(
                ((features.astype(np.int32), values), languages.index(language))
            )

    nonzero_features, weights = (optimiser or Ftrl()).fit(train_set, len(languages))
    feature_to_row, weights = np.zeros(NGRAMS.size, np.int32), np.pad(
        weights, ((1, 0), (0, 0))
    )
    feature_to_row[nonzero_features] = 1 + np.arange(len(nonzero_features))
    logits = np.array(
        [
            values @ weights[feature_to_row[features]]
            for (features, values), _ in calibration_set
        ],
        np.float64,
    )
    temperature = fit_temperature(
        logits, np.array([label for _, label in calibration_set])
    )
    return LanguageModel(languages, idf, feature_to_row, weights, temperature)


def _augment_text(text: str, other_text: str, rng: np.random.Generator) -> list[str]:
    spans = (
        (rng.integers(len(text) - length), length)
        for length in SNIPPET_CHARS
        if length < len(text)
    )
    mixed_text = f"{text} {other_text[: int(QUOTED_SHARE * len(text))]}"
    return [
        text,
        mixed_text,
        *(text[start : start + length] for start, length in spans),
    ]


def identify_language(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole text, and ``score``, its probability.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no
    languages. Ties resolve to the first language in sorted order. Long texts are processed in full, in chunks.
    Each row is scored independently on its text alone, so duplicates get the same result. Existing ``lang_pred``
    and ``score`` columns are overwritten; others are preserved. Empty input gives empty output. No shuffle occurs.
    """
    scored_df, pred_col = _with_prediction(docs, model, text_col)
    return scored_df.withColumns(
        {"lang_pred": col(pred_col).language, "score": col(pred_col).score}
    ).drop(pred_col)


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows, unchanged, for which ``identify_language`` detects a language with a score of at least ``min_score``.

    A model with no languages cannot score texts, so in that case only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(text_or_empty(text_col).rlike(_LETTER.pattern))
    scored_df, pred_col = _with_prediction(docs, model, text_col)
    return scored_df.filter(
        (col(pred_col).language != UNDETERMINED) & (col(pred_col).score >= min_score)
    ).drop(pred_col)


def _with_prediction(
    docs: DataFrame, model: LanguageModel, text_col: str
) -> tuple[DataFrame, str]:
    spark = docs.sparkSession
    pred_col = temp_column_name()
    broadcast_model = spark.sparkContext.broadcast(model)
    predict_udf = make_arrow_udf(
        spark,
        lambda text: broadcast_model.value.predict(text.decode(errors="replace")),
        "language string, score double",
    )
    return docs.withColumn(pred_col, predict_udf(utf8_bytes(text_col))), pred_col
