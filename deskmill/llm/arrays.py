"""Small numpy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def bounded_batches(
    batches: Iterable[pa.RecordBatch],
    column: str,
    max_bytes: int,
    max_rows: int = 10_000,
) -> Iterator[pa.RecordBatch]:
    """Split batches so `column` is at most `max_bytes` in each. An oversized row is yielded alone."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        start = 0
        while start < batch.num_rows:
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, side="right")
                - 1
                - start
            )
            n_rows = min(max(rows_within_limit, 1), max_rows)
            yield batch.slice(start, n_rows)
            start += n_rows


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and their boundary offsets."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_groups(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the group index and within-group position of each element of consecutive groups."""
    group_ids = np.repeat(np.arange(len(lengths)), lengths)
    return group_ids, np.arange(len(group_ids)) - lengths_to_offsets(lengths)[group_ids]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def combine_hashes(first: np.ndarray, second: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash ordered pairs of 64-bit values."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15 + 2 * seed)
    mixed += second
    mixed ^= mixed >> 32
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed
