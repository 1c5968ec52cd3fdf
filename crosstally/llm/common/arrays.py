"""Vectorized NumPy helpers for batches of variable-length rows."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np


class RaggedArray(NamedTuple):
    """Variable-length rows stored in a flat array: row ``i`` is ``values[starts[i]:ends[i]]``."""

    values: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and offset within that row, given the row lengths."""
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        row_indices,
        np.arange(len(row_indices)) - (np.cumsum(lengths) - lengths)[row_indices],
    )


def segment_sums(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to zero."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return prefix_sums[ends] - prefix_sums[starts]


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def rolling_reduce(
    values: np.ndarray, window_size: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window by repeatedly combining two smaller, overlapping windows."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def hash_ngrams(tokens: np.ndarray, n: int) -> np.ndarray:
    """Compute a 64-bit hash of each token n-gram."""
    hashes = rolling_reduce(
        tokens.astype(np.uint64), n, lambda left, right: mix64(~left) + right
    )
    return mix64(hashes)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield contiguous slices of total size at most ``limit``. An oversized item gets its own."""
    cumulative_sizes, start = np.cumsum(sizes), 0
    while start < len(cumulative_sizes):
        cutoff = cumulative_sizes[start] - sizes[start] + limit
        stop = max(start + 1, int(np.searchsorted(cumulative_sizes, cutoff, "right")))
        yield slice(start, stop)
        start = stop


def group_slices(
    keys: np.ndarray, sizes: np.ndarray | None = None, limit: int = 0
) -> list[slice]:
    """Return a slice per run of equal keys. With ``sizes``, merge adjacent runs up to ``limit``."""
    boundaries = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    if sizes is None:
        return [slice(start, stop) for start, stop in pairwise(boundaries)]
    merged_runs = bounded_slices(np.add.reduceat(sizes, boundaries[:-1]), limit)
    return [
        slice(boundaries[runs.start], boundaries[runs.stop]) for runs in merged_runs
    ]
