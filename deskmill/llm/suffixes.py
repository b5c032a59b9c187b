"""Suffix array construction and anchor (minimizer) selection for buffers of a few megabytes.

Functions take multiple pieces concatenated in `data`, with `offsets` marking their boundaries. A
*window* is `width` consecutive bytes within one piece; every piece contains at least one window.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from deskmill.llm.arrays import combine_hashes, enumerate_groups, run_start_mask

# Length of the q-grams used for the initial buckets: one machine word.
Q = 8
# Buckets are refined in groups of about this many suffixes so that each group fits in CPU cache.
GROUP_SUFFIXES = 1 << 14
_POSITION_BITS = 24


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array sorted on at least the first `depth` bytes (bucket-pointer refinement).

    Suffixes are first bucketed by their leading q-gram, and each stores a pointer to its bucket.
    Each bucket is then sorted by the pointers at offset q, remaining ties by those at offset 2q,
    and so on. Pointers are updated in place, so a bucket that refers to fully sorted buckets is
    resolved in one step, regardless of the length of its suffixes' common prefix.
    """
    suffix_array = np.arange(len(data))
    pointers = np.zeros(len(data) + depth, np.int64)

    def split_buckets(indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sort the suffixes at these suffix array indices by key; return the indices still tied."""
        key_order = np.argsort(keys)
        suffix_array[indices] = suffixes = suffix_array[indices][key_order]
        is_bucket_start = run_start_mask(keys[key_order])
        pointers[suffixes] = (
            np.maximum.accumulate(np.where(is_bucket_start, indices, 0)) + 1
        )
        return indices[~(is_bucket_start & np.roll(is_bucket_start, -1))]

    def refine_buckets(indices: np.ndarray) -> None:
        for offset in range(Q, depth, Q):
            suffixes = suffix_array[indices]
            indices = split_buckets(
                indices, pointers[suffixes] << 32 | pointers[suffixes + offset]
            )
            if not len(indices):
                return

    tied_indices = split_buckets(
        suffix_array.copy(), _encode_qgrams(np.pad(data, (0, Q - 1)))
    )
    buckets = pointers[suffix_array[tied_indices]]
    for group in np.split(
        tied_indices, np.unique(np.searchsorted(buckets, buckets[::GROUP_SUFFIXES]))
    ):
        refine_buckets(group)
    return suffix_array


def find_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return the positions of windows that duplicate an earlier window, in ascending order."""
    piece_indices, positions = enumerate_groups(np.diff(offsets) - width + 1)
    is_window = np.zeros(len(data), bool)
    is_window[offsets[piece_indices] + positions] = True
    suffix_array = build_suffix_array(data, width)
    suffix_array = suffix_array[is_window[suffix_array]]
    is_group_start = run_start_mask(
        sliding_window_view(data, width)[suffix_array].view(f"V{width}").ravel()
    )
    first_occurrences = np.minimum.reduceat(
        suffix_array, np.flatnonzero(is_group_start)
    )
    is_window[first_occurrences] = False
    return np.flatnonzero(is_window)


def split_into_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, width: int, anchor_bytes: int, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group consecutive windows into runs that share an anchor. `data` must be under 16 MB.

    A window's anchor is its minimizer: the substring of length `anchor_bytes` with the smallest
    hash. Equal windows therefore have equal anchors regardless of position. Returns each run's
    piece index, first window offset within the piece, window count and anchor hash.
    """
    hashes = _encode_qgrams(data)
    for step in _doubling_steps(Q, anchor_bytes):
        hashes = combine_hashes(hashes[:-step], hashes[step:], seed)
    position_mask = np.uint64((1 << _POSITION_BITS) - 1)
    minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(1, width - anchor_bytes + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])

    is_boundary = np.pad(run_start_mask(minimizers), (0, width))
    is_boundary[offsets] = is_boundary[offsets[1:] - width + 1] = True
    boundaries = np.flatnonzero(is_boundary)
    piece_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    in_bounds = boundaries[:-1] + width <= offsets[piece_indices + 1]
    piece_indices = piece_indices[in_bounds]
    starts = boundaries[:-1][in_bounds]
    counts = np.diff(boundaries)[in_bounds]
    return (
        piece_indices,
        starts - offsets[piece_indices],
        counts,
        hashes[minimizers[starts] & position_mask],
    )


def _encode_qgrams(data: np.ndarray) -> np.ndarray:
    """Encode the q-gram at each position as an integer that preserves lexicographic order."""
    return np.ndarray(len(data) - Q + 1, ">u8", data, strides=(1,)).astype(np.uint64)


def _doubling_steps(size: int, target_size: int) -> list[int]:
    """Return the shifts that, applied in order, grow a range from `size` to `target_size` items."""
    steps = []
    while size < target_size:
        steps.append(min(size, target_size - size))
        size += steps[-1]
    return steps
