"""Hashed character n-gram features of full texts, and their document frequencies in a corpus."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import run_bounds
from starloom.llm.frames import utf8_bytes, distribute_library

# The 32-bit golden ratio constant: an odd multiplier that mixes the low bits across the whole word.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARS_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class CharNgrams:
    """N-grams of ``shortest`` to ``longest`` characters, hashed to ``bits`` bits.

    Texts are lower-cased and padded with a space on each side, and control characters are treated as spaces.
    With ``within_words``, an n-gram may start or end with a space but cannot contain one elsewhere.
    """

    shortest: int
    longest: int
    bits: int
    within_words: bool = False

    @property
    def size(self) -> int:
        return 1 << self.bits

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted feature indices present in the text and their counts."""
        codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        if len(codes) <= _CHARS_AT_ONCE:
            features = np.sort(self._starting_in(codes))
            starts, ends = run_bounds(features)
            return features[starts].astype(np.intp), ends - starts
        chunks = (
            self._starting_in(codes[offset:])
            for offset in range(0, len(codes), _CHARS_AT_ONCE)
        )
        counts = sum(np.bincount(features, minlength=self.size) for features in chunks)
        return counts.nonzero()[0], counts[counts > 0]

    def _starting_in(self, codes: np.ndarray) -> np.ndarray:
        """Return the feature index of every n-gram that starts in the first chunk of ``codes``."""
        codes = np.maximum(codes[: _CHARS_AT_ONCE + self.longest - 1], ord(" "))
        hashes = codes * _HASH_MULTIPLIER
        in_word = np.ones(len(codes), bool)
        selected = []
        for length in range(1, self.longest + 1):
            if length > 1:
                hashes = (
                    (hashes[:-1] ^ (hashes[:-1] >> 15)) + codes[length - 1 :]
                ) * _HASH_MULTIPLIER
                in_word = in_word[:-1] & (
                    length == 2 or codes[length - 2 : -1] != ord(" ")
                )
            if length >= self.shortest:
                chunk_hashes = hashes[:_CHARS_AT_ONCE]
                selected.append(
                    chunk_hashes.compress(in_word[:_CHARS_AT_ONCE])
                    if self.within_words
                    else chunk_hashes
                )
        return np.concatenate(selected) >> (32 - self.bits)

    def document_frequencies(self, texts: DataFrame) -> tuple[np.ndarray, int]:
        """Return each feature's document frequency in the ``text`` column, and the total row count.

        Counts are pre-aggregated per partition, and the collected result is bounded by the number of features.
        """

        def count_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.size + 1, np.int64)
            for batch in batches:
                counts[-1] += len(batch)
                for text in batch["text"]:
                    counts[self.count(text.as_py().decode(errors="replace"))[0]] += 1
            yield pa.record_batch(
                {"feature": counts.nonzero()[0], "rows": counts[counts > 0]}
            )

        distribute_library(texts.sparkSession)
        partials = texts.select(utf8_bytes("text").alias("text")).mapInArrow(
            count_partition, "feature long, rows long"
        )
        totals = partials.groupBy("feature").agg(F.sum("rows").alias("rows")).toArrow()
        frequencies = np.zeros(self.size + 1, np.int64)
        frequencies[totals["feature"].to_numpy()] = totals["rows"].to_numpy()
        return frequencies[:-1], int(frequencies[-1])
