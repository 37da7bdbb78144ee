"""Compute a sequence packing plan from a histogram of chunk lengths (Krell et al., 2021).

A *pattern* is a combination of lengths that fills a window exactly. Non-negative least squares finds the
repeat count of each pattern that best covers the histogram. The cost depends on the window size, not on
the number of chunks.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Patterns are enumerated in memory. Depth 3 fits this limit for windows up to about 4,900; depth 2 for any window.
MAX_PATTERNS = 2_000_000

Pattern = tuple[int, ...]


class Slots(NamedTuple):
    """Slots for ``pieces`` chunks of one length, from index ``first``. Slot n is at token ``position + n * stride``."""

    length: int
    first: int
    pieces: int
    position: int
    stride: int


def plan_slots(histogram: np.ndarray, depth: int) -> list[Slots]:
    """Plan a slot for every chunk, given ``histogram[n]`` chunks of length ``n`` and window size ``len(histogram)``.

    Least squares packs most chunks and a greedy pass handles the residuals. Any that still do not fill a
    window are concatenated, to be split at window boundaries. Only the last window can be partially filled.
    """
    window = len(histogram)
    remaining = histogram.astype(np.int64)
    patterns = enumerate_patterns(remaining, depth)
    packed = [
        *_round_repeats(patterns, solve_repeats(patterns, remaining), remaining),
        *_pack_greedily(remaining),
    ]

    slots, assigned, position = [], Counter(), 0
    for pattern, repeats in packed:
        for index, length in enumerate(pattern):
            slots.append(
                Slots(
                    length,
                    assigned[length],
                    repeats,
                    position + sum(pattern[:index]),
                    window,
                )
            )
            assigned[length] += repeats
        position += repeats * window
    for length in remaining.nonzero()[0][::-1].tolist():
        slots.append(
            Slots(length, assigned[length], int(remaining[length]), position, length)
        )
        position += int(remaining[length]) * length
    return slots


def enumerate_patterns(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Return all patterns of up to ``depth`` observed lengths, one per row, in descending order and zero-padded."""
    window, is_present = len(histogram), histogram > 0
    is_present[0] = True
    patterns = np.zeros((1, 0), np.int64)
    for remaining_depth in range(depth, 0, -1):
        capacity = window - patterns.sum(axis=1)
        max_length = patterns.min(axis=1, initial=window - 1)
        min_length = -(-capacity // remaining_depth)
        num_choices = np.maximum(np.minimum(capacity, max_length) - min_length + 1, 0)
        if num_choices.sum() > MAX_PATTERNS:
            raise ValueError(
                f"A window of {window} has too many patterns of {depth} lengths; lower the depth."
            )
        parent_idx = np.repeat(np.arange(len(patterns)), num_choices)
        length = (
            min_length[parent_idx]
            + np.arange(len(parent_idx))
            - (np.cumsum(num_choices) - num_choices)[parent_idx]
        )
        patterns = np.column_stack([patterns[parent_idx], length])[is_present[length]]
    return patterns


class _InverseGram:
    """Inverse Gram matrix of the selected patterns, maintained with batched rank-one updates."""

    def __init__(self, size: int, batch_size: int = 64):
        self._settled = np.zeros((size, size))
        self._pending = 0
        self._vectors = np.zeros((batch_size, size))
        self._factors = np.zeros(batch_size)

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a sparse vector."""
        nonzero = vector.nonzero()[0]
        pending = self._vectors[: self._pending]
        factors = pending[:, nonzero] @ vector[nonzero] * self._factors[: self._pending]
        return vector[nonzero] @ self._settled[nonzero] + factors @ pending

    def add_outer(self, vector: np.ndarray, factor: float) -> None:
        self._vectors[self._pending], self._factors[self._pending] = vector, factor
        self._pending += 1
        if self._pending == len(self._factors):
            self._settled += self._vectors.T @ (self._vectors * self._factors[:, None])
            self._pending = 0


def solve_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the pattern repeat counts that best fit the histogram, by non-negative least squares.

    Uses the Lawson-Hanson active-set method. The solution has no more patterns than distinct lengths, so
    rounding loses little. The basis holds the selected patterns and has one entry per observed length.
    """
    basis_size = np.count_nonzero(histogram)
    window = len(histogram)
    basis = np.full(basis_size, -1)
    weights = np.zeros(basis_size)
    inverse = _InverseGram(basis_size)
    pattern_columns = np.ascontiguousarray(patterns.T)
    for _ in range(10 * basis_size if len(patterns) else 0):
        lengths = patterns[basis] * (basis >= 0)[:, None]
        residual = histogram - np.bincount(
            lengths.ravel(), np.repeat(weights, patterns.shape[1]), window
        )
        residual[0] = 0
        gains = sum(residual.take(pattern_column) for pattern_column in pattern_columns)
        entering = gains.argmax()
        free_idx = basis.argmin()
        usage = np.bincount(patterns[entering], minlength=window).astype(float)
        usage[0] = 0
        overlap = usage[lengths].sum(axis=1)
        direction = inverse.times(overlap)
        schur_complement = usage @ usage - overlap @ direction
        if gains[entering] < 1e-2 or basis[free_idx] >= 0 or schur_complement < 1e-9:
            break

        basis[free_idx], direction[free_idx] = entering, -1
        inverse.add_outer(direction, 1 / schur_complement)
        unconstrained = weights - direction * gains[entering] / schur_complement
        while len(negative := ((unconstrained < 0) & (basis >= 0)).nonzero()[0]):
            step_sizes = weights[negative] / (
                weights[negative] - unconstrained[negative]
            )
            leaving = negative[step_sizes.argmin()]
            weights = np.maximum(
                weights + step_sizes.min() * (unconstrained - weights), 0
            )
            column = inverse.times((np.arange(basis_size) == leaving).astype(float))
            inverse.add_outer(column, -1 / column[leaving])
            unconstrained -= column * unconstrained[leaving] / column[leaving]
            basis[leaving] = -1
        weights = np.where(basis >= 0, unconstrained, 0)

    repeats = np.zeros(len(patterns))
    repeats[basis[basis >= 0]] = weights[basis >= 0]
    return repeats


def _consume_pattern(pattern: Pattern, max_repeats: int, remaining: np.ndarray) -> int:
    """Subtract the pattern from ``remaining`` as often as possible, up to ``max_repeats``, and return the count."""
    usage = Counter(pattern)
    repeats = min(
        max_repeats,
        *(int(remaining[length]) // count for length, count in usage.items()),
    )
    for length, count in usage.items():
        remaining[length] -= repeats * count
    return repeats


def _round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, remaining: np.ndarray
) -> Iterator[tuple[Pattern, int]]:
    """Round all repeats down, then round up the largest fractions while chunks remain. Mutates ``remaining``."""
    indices = sorted(repeats.nonzero()[0], key=lambda i: -(repeats[i] % 1))
    selected = [
        tuple(length for length in patterns[i].tolist() if length) for i in indices
    ]
    floors = [
        _consume_pattern(pattern, int(repeats[i]), remaining)
        for pattern, i in zip(selected, indices, strict=True)
    ]
    for pattern, floor in zip(selected, floors, strict=True):
        if rounded := floor + _consume_pattern(pattern, 1, remaining):
            yield pattern, rounded


def _pack_greedily(remaining: np.ndarray) -> Iterator[tuple[Pattern, int]]:
    """Yield patterns of any depth by extending each chunk with the longest ones that fit. Mutates ``remaining``."""
    for first_length in remaining.nonzero()[0][::-1].tolist():
        while remaining[first_length]:
            available = remaining.copy()
            pattern = [first_length]
            capacity = len(remaining) - first_length
            available[first_length] -= 1
            while len(candidates := available[: capacity + 1].nonzero()[0]):
                pattern.append(int(candidates[-1]))
                available[pattern[-1]] -= 1
                capacity -= pattern[-1]
            if capacity:
                break
            yield tuple(pattern), _consume_pattern(
                tuple(pattern), int(remaining[first_length]), remaining
            )
