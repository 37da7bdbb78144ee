"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) of the buckets in a single task.

Multikey quicksort orders suffixes by their first few bytes, which distinguishes most of them. The
remaining ties share long prefixes, on which quicksort is slow, so they are sorted with blind tries.
Each step is vectorized across all unresolved groups, so the loops iterate over depth rather than suffixes.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starloom.llm.arrays import run_bounds

SHALLOW_DEPTH = 16
_KEY_BYTES = 8
_COMPARE_BATCH_SIZE = 4096


def suffix_ranks(
    data: np.ndarray, starts: np.ndarray, bucket_sizes: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's rank in the suffix array, comparing only the first ``depth`` bytes.

    ``starts`` contains the suffix offsets in ``data``, grouped by bucket. Each suffix must have at least ``depth``
    bytes. Bucket order is preserved, and suffixes that tie within a bucket share their minimum rank.
    """
    shallow_depth = min(SHALLOW_DEPTH, depth - depth % _KEY_BYTES)
    ranks = _multikey_quicksort(data, starts, bucket_sizes, shallow_depth)
    if depth > shallow_depth:
        _order_by_blind_tries(
            sliding_window_view(data, depth)[:, shallow_depth:], starts, ranks
        )
    return ranks


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, max_depth: int
) -> np.ndarray:
    """Rank suffixes by their first ``max_depth`` bytes using three-way partitioning.

    Suffixes equal to the pivot advance to the next key.
    """
    group_starts = np.cumsum(sizes) - sizes
    depths = np.zeros(len(sizes), np.int64)
    group = np.repeat(np.arange(len(sizes)), sizes)
    ranks = group_starts[group]
    if not max_depth:
        return ranks
    keys_by_offset = np.ndarray(
        len(data) - _KEY_BYTES + 1, ">u8", data, strides=(1,)
    ).astype(np.uint64)
    # Each group's pivot is its last member, so shuffle to avoid the worst case on already sorted input.
    members = np.random.default_rng(0).permutation(len(starts))
    group, offsets = group[members], starts[members]
    while len(members):
        keys = keys_by_offset[offsets + depths[group]]
        pivots = np.empty(len(group_starts), np.uint64)
        pivots[group] = keys
        pivot = pivots[group]
        partition = 3 * group + (keys >= pivot) + (keys > pivot)

        sizes = np.bincount(partition, minlength=3 * len(group_starts)).reshape(-1, 3)
        group_starts = (
            group_starts[:, None] + np.cumsum(sizes, axis=1) - sizes
        ).ravel()
        depths = (depths[:, None] + [0, _KEY_BYTES, 0]).ravel()
        ranks[members] = group_starts[partition]

        is_unresolved = (sizes.ravel() > 1) & (depths < max_depth)
        pending = is_unresolved[partition].nonzero()[0]
        members = members[pending]
        offsets = offsets[pending]
        group = (np.cumsum(is_unresolved) - 1)[partition[pending]]
        group_starts = group_starts[is_unresolved]
        depths = depths[is_unresolved]
    return ranks


def _order_by_blind_tries(
    tails: np.ndarray, starts: np.ndarray, ranks: np.ndarray
) -> None:
    """Refine ``ranks`` in place, with one blind trie for each group of equal rank.

    A blind trie stores only its branch offsets and the byte on each branch. In each step, every
    unresolved subtree picks one member as its leaf. Every other member has reached that leaf using only
    branch bytes, is compared with it once, and branches off at the first mismatch. Traversing the
    branches from left to right gives the sort order, and a branch with several members becomes a subtree
    in the next step. Members equal to the leaf share its rank.
    """
    width = tails.shape[1]
    members = (np.bincount(ranks)[ranks] > 1).nonzero()[0]
    members = members[np.argsort(ranks[members])]
    while len(members):
        subtree = ranks[members]
        first, end = run_bounds(subtree)
        subtree_starts = np.repeat(first, end - first)
        member_starts = starts[members]
        leaf_starts = starts[members[subtree_starts]]
        offset = _first_difference(tails, member_starts, leaf_starts)
        byte = tails[member_starts, offset].astype(np.int64)
        side = np.sign(byte - tails[leaf_starts, offset])

        # Sort branches by ascending depth to the left of the leaf and by descending depth to the right.
        branch_keys = (
            subtree * (2 * width + 1) + width + side * (width - offset)
        ) * 256 + byte
        order = np.argsort(branch_keys)
        first, end = run_bounds(branch_keys[order])
        members = members[order]
        ranks[members] = subtree + np.repeat(first, end - first) - subtree_starts
        members = members[(side[order] != 0) & np.repeat(end - first > 1, end - first)]


def _first_difference(
    tails: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the offset of the first mismatch in each pair of tails, or 0 if they are equal."""
    batches = (
        slice(start, start + _COMPARE_BATCH_SIZE)
        for start in range(0, len(left), _COMPARE_BATCH_SIZE)
    )
    return np.concatenate(
        [
            (tails[left[batch]] != tails[right[batch]]).argmax(axis=1)
            for batch in batches
        ]
    )
