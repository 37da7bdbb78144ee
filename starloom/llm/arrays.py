"""Array helpers for the work inside one task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# The golden ratio in 64 bits: an odd multiplier that spreads low bits over the whole word.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def run_bounds(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values starts, and where it has ended."""
    edges = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=edges[1:-1])
    places = edges.nonzero()[0]
    return places[:-1], places[1:]


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges of these starts and sizes, one after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def ngram_hashes(symbols: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` symbols, built by doubling the run in log(size) passes."""
    hashes = symbols.astype(np.uint64) + np.uint64(seed + 1)
    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        joined = hashes[:-step] * _HASH_MULTIPLIER
        joined ^= joined >> np.uint64(29)
        joined += hashes[step:]
        hashes, covered = joined, covered + step
    return hashes * _HASH_MULTIPLIER


def sliding_window_argmin(hashes: np.ndarray, window: int) -> np.ndarray:
    """For every ``window`` consecutive hashes, the place of the one whose upper half is least; the first on a tie."""
    least = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window:
        step = min(covered, window - covered)
        least = np.minimum(least[:-step], least[step:])
        covered = covered + step
    return (least & _LOW_32_MASK).view(np.int64)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Batches that are sorted by an integer ``key``, cut anew so that no key lies in two of them."""
    rest = None
    for batch in filter(len, batches):
        rows = batch if rest is None else pa.concat_batches([rest, batch])
        keys = rows[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield rows.slice(0, cut)
        rest = rows.slice(cut)
    if rest is not None:
        yield rest
