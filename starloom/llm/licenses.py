"""Detect licence texts and notices in documents.

Texts are normalised to lower-case alphanumeric characters and fingerprinted by winnowing (Schleimer et al.,
2003), which selects the minimum hash in each sliding window of character n-grams. An inverted index of
template fingerprints identifies candidate regions. Only those regions are aligned at the word level, using
banded Smith-Waterman around the diagonals of the matching fingerprints.
"""

import sys
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, col, get

from starloom.llm.arrays import ngram_hashes, run_bounds, sliding_window_argmin
from starloom.llm.frames import utf8_bytes, make_arrow_udf
from starloom.llm.license_templates import COMMON_LICENSES, Template

# Any common substring of GRAM + WINDOW - 1 alphanumeric characters guarantees a shared fingerprint.
GRAM, WINDOW = 10, 6
# Maximum distance, in words, between an alignment and the diagonals of its fingerprints.
BAND_WIDTH = 12
MATCH, MISMATCH, GAP = 2, -1, -1
# Fraction of a template's fingerprints that a candidate region must contain, scaled by the minimum coverage.
CANDIDATE_SHARE = 0.25
# Notices of up to this many words must match in full, since a single word identifies the licence or its version.
NOTICE_WORDS = 12
# The index is broadcast to every worker, so the total template length is capped.
MAX_TEMPLATE_CHARS = 5_000_000

_CHARS_AT_ONCE = 1 << 16


class Match(NamedTuple):
    """A licence match at characters ``[start, end)``. ``coverage`` is the fraction of template words matched."""

    license: str
    coverage: float
    start: int
    end: int


@cache
def _case_fold_table() -> np.ndarray:
    """Return a lookup table mapping alphanumeric code points to lower case and all others to 0."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(char.lower()[0]) if char.isalnum() else 0 for char in characters),
        np.uint32,
    )


class _TokenizedText:
    """A text as its folded letters and digits, and where its words lie in those and in the original."""

    def __init__(self, text: str):
        codes = _case_fold_table().take(
            np.frombuffer(text.encode("utf-32-le"), np.uint32)
        )
        is_alnum = codes != 0
        boundaries = np.diff(is_alnum, prepend=False, append=False).nonzero()[0]
        self.symbols = codes[is_alnum]
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.offsets = np.append(0, np.cumsum(self.ends - self.starts))

    def __len__(self) -> int:
        return len(self.starts)

    def words(self, start: int, end: int) -> list[bytes]:
        return [
            self.symbols[self.offsets[i] : self.offsets[i + 1]].tobytes()
            for i in range(start, end)
        ]

    def word_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def fingerprints(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the winnowed hashes and their positions in ``symbols``, one chunk at a time."""
        overlap = GRAM + WINDOW - 2
        for offset in range(0, len(self.symbols) - overlap, _CHARS_AT_ONCE):
            hashes = ngram_hashes(
                self.symbols[offset : offset + _CHARS_AT_ONCE + overlap], GRAM
            )
            min_positions = sliding_window_argmin(hashes, WINDOW)
            positions = min_positions[run_bounds(min_positions)[0]]
            yield hashes[positions], offset + positions


class LicenseScanner:
    """Licence matcher backed by an inverted index from fingerprints to (template, word position) pairs."""

    def __init__(
        self, templates: Sequence[Template] = COMMON_LICENSES, min_coverage: float = 0.8
    ):
        if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
            raise ValueError(
                f"Templates of more than {MAX_TEMPLATE_CHARS} characters are too large to broadcast."
            )
        self._min_coverage = min_coverage
        self._licenses = [template.license for template in templates]
        self._words = []
        self._fingerprints = []
        self._vocabulary: dict[bytes, int] = {}
        self._postings: dict[int, list[tuple[int, int]]] = {}
        for template_id, template in enumerate(templates):
            self._add(template_id, _TokenizedText(template.text))
        # Prefilter on the high bits to reject most of a document's fingerprints without an index lookup.
        self._maybe_known = np.zeros(1 << 20, bool)
        self._maybe_known[np.array(list(self._postings), np.uint64) >> 44] = True

    def _add(self, template_id: int, text: _TokenizedText) -> None:
        seen = set()
        for hashes, positions in text.fingerprints():
            for fingerprint, word_pos in zip(
                hashes.tolist(), text.word_at(positions).tolist(), strict=True
            ):
                self._postings.setdefault(fingerprint, []).append(
                    (template_id, word_pos)
                )
                seen.add(fingerprint)
        if not seen:
            raise ValueError(
                f"A template of {self._licenses[template_id]} needs {GRAM + WINDOW - 1} letters and digits."
            )
        word_ids = [
            self._vocabulary.setdefault(word, len(self._vocabulary))
            for word in text.words(0, len(text))
        ]
        self._words.append(np.array(word_ids))
        self._fingerprints.append(len(seen))

    def scan(self, content: str) -> list[Match]:
        """Return matches sorted by position. Overlaps are resolved by highest alignment score, then coverage."""
        text, candidates = _TokenizedText(content), []
        for template_id, low, high in self._candidates(text):
            template = self._words[template_id]
            first, end = max(low, 0), min(high + len(template), len(text))
            words = np.full(high + len(template) - low, -1)
            words[first - low : end - low] = [
                self._vocabulary.get(word, -1) for word in text.words(first, end)
            ]
            required = max(
                len(template)
                * (self._min_coverage if len(template) > NOTICE_WORDS else 1)
                - 1e-9,
                1,
            )
            while (
                _count_shared_words(template, words) >= required
                and (aligned := align_in_band(template, words)).matched >= required
            ):
                words[aligned.first : aligned.last + 1] = -1
                coverage = aligned.matched / len(template)
                candidates.append(
                    (
                        aligned.score,
                        coverage,
                        template_id,
                        low + aligned.first,
                        low + aligned.last,
                    )
                )

        covered, matches = np.zeros(len(text), bool), []
        for _, coverage, template_id, first, last in sorted(
            candidates, key=lambda c: (-c[0], -c[1], *c[2:])
        ):
            if not covered[first : last + 1].any():
                covered[first : last + 1] = True
                matches.append(
                    Match(
                        self._licenses[template_id],
                        coverage,
                        int(text.starts[first]),
                        int(text.ends[last]),
                    )
                )
        return sorted(matches, key=lambda match: match.start)

    def _candidates(self, text: _TokenizedText) -> Iterator[tuple[int, int, int]]:
        """Yield candidate template ids, each with the earliest and latest start word allowed by its band."""
        hits_by_template = defaultdict(list)
        for hashes, positions in text.fingerprints():
            likely = self._maybe_known[hashes >> 44].nonzero()[0]
            for fingerprint, pos in zip(
                hashes[likely].tolist(),
                text.word_at(positions[likely]).tolist(),
                strict=True,
            ):
                for template_id, template_pos in self._postings.get(fingerprint, ()):
                    hits_by_template[template_id].append(
                        (pos - template_pos, fingerprint)
                    )

        for template_id, template_hits in hits_by_template.items():
            min_hits = (
                CANDIDATE_SHARE * self._min_coverage * self._fingerprints[template_id]
            )
            max_drift = BAND_WIDTH + len(self._words[template_id]) // 4
            # Diagonal buckets overlap by half, so all hits of a match share a bucket even if its diagonal drifts.
            buckets = defaultdict(list)
            for hit in template_hits:
                buckets[hit[0] // max_drift].append(hit)
                buckets[hit[0] // max_drift + 1].append(hit)
            bands = {
                (min(hits)[0], max(hits)[0])
                for hits in buckets.values()
                if len({h for _, h in hits}) >= min_hits
            }
            yield from (
                (template_id, low - BAND_WIDTH, high + BAND_WIDTH)
                for low, high in bands
            )


def _count_shared_words(template: np.ndarray, words: np.ndarray) -> int:
    """Count shared words, ignoring order. This upper bound on matches avoids expensive alignments of long texts."""
    return (Counter(template.tolist()) & Counter(words.tolist())).total()


class Alignment(NamedTuple):
    score: int
    matched: int
    first: int
    last: int


def align_in_band(template: np.ndarray, words: np.ndarray) -> Alignment:
    """Return the best local alignment in which template word ``i`` can only align with ``words[i : i + width]``.

    The band width is the difference in length plus one. Each row of the scoring matrix is vectorised.
    Every cell tracks its path's match count and start position, so no traceback is needed.
    """
    width = len(words) - len(template) + 1
    offsets = np.arange(width)
    cells = np.zeros((3, width + 1), np.int64)
    best = Alignment(0, 0, 0, 0)
    for row, word in enumerate(template):
        is_match = words[row : row + width] == word
        score, matched, first = cells[:, :width]
        is_active = score > 0
        path_start = np.where(is_active, first, row + offsets)
        diagonal = np.stack(
            [
                score + np.where(is_match, MATCH, MISMATCH),
                matched * is_active + is_match,
                path_start,
            ]
        )
        deletion = cells[:, 1:] + [[GAP], [0], [0]]
        best_move = np.where(diagonal[0] >= deletion[0], diagonal, deletion)

        # Insertions in the text extend a path along the row; a running maximum finds the best source offset.
        adjusted = best_move[0] - GAP * offsets
        source = np.maximum.accumulate(
            np.where(adjusted == np.maximum.accumulate(adjusted), offsets, 0)
        )
        cells[:, :width] = best_move[:, source]
        cells[0, :width] = np.maximum(adjusted[source] + GAP * offsets, 0)
        best_offset = int(cells[0].argmax())
        if cells[0, best_offset] > best.score:
            best = Alignment(*cells[:, best_offset].tolist(), row + best_offset)
    return best


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = COMMON_LICENSES,
    min_coverage: float = 0.8,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add ``matches`` (licence, coverage and span of each match) and the best match's ``license`` and ``coverage``.

    Spans are zero-based character offsets. The best match has the highest coverage, with ties going to the
    earliest. Null, empty or unmatched texts get no matches and nulls in the other two columns. Long texts
    are not truncated. Rows, including duplicates, are scanned independently of each other and of other
    columns; only the three output columns are overwritten. Empty input gives empty output. No shuffle is needed.
    """
    spark = docs.sparkSession
    scanner = spark.sparkContext.broadcast(LicenseScanner(templates, min_coverage))
    scan_udf = make_arrow_udf(
        spark,
        lambda text: scanner.value.scan(text.decode(errors="replace")),
        "array<struct<license: string, coverage: double, start: long, end: long>>",
    )
    coverage = array_max(col("matches").coverage)
    best_license = get(
        col("matches").license,
        array_position(col("matches").coverage, coverage).cast("int") - 1,
    )
    return docs.withColumn("matches", scan_udf(utf8_bytes(text_col))).withColumns(
        {"license": best_license, "coverage": coverage}
    )
