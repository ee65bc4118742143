"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

# An odd base for polynomial hashes, and the two multipliers of the SplitMix64 finalizer.
_BASE = 0x9E3779B97F4A7C15
_MIXERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Cut rows into stretches of about ``max_bytes``, so that working memory follows that and the longest text."""
    sizes = pc.binary_length(texts).to_numpy()
    return [
        slice(*ends)
        for ends in pairwise(
            [*run_starts(np.cumsum(sizes + 1) // max_bytes), len(texts)]
        )
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``max_bytes`` of a text column."""
    for batch in batches:
        for rows in slice_by_bytes(batch[column], max_bytes):
            yield batch[rows]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal rows begins."""
    fresh = np.ones(len(columns[0]), bool)
    fresh[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(fresh)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after another."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def ngram_starts(rows: np.ndarray, length: int) -> np.ndarray:
    """The positions from which ``length`` items in a row belong to the same text."""
    return np.flatnonzero(rows[length - 1 :] == rows[: max(len(rows) - length + 1, 0)])


def to_list_array(values: np.ndarray, rows: np.ndarray, n_rows: int) -> pa.ListArray:
    """One list per row, from values that are in the order of their rows."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32), values
    )


class SpanHasher:
    """64-bit Karp-Rabin hashes of any spans of one array of unsigned integers, each in constant time.

    A span's hash depends only on its values, so hashes from different arrays and tasks can be compared.
    """

    def __init__(self, values: np.ndarray) -> None:
        self._powers = np.cumprod(np.broadcast_to(np.uint64(_BASE), len(values) + 1))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.multiply(self._powers[:-1], values, out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)
        self._unshift = np.uint64(pow(_BASE, -len(values), 1 << 64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = (
            (self._sums[ends] - self._sums[starts])
            * self._powers[::-1][starts]
            * self._unshift
        )
        hashes += (ends - starts).astype(np.uint64)
        hashes = (hashes ^ (hashes >> 30)) * _MIXERS[0]
        hashes = (hashes ^ (hashes >> 27)) * _MIXERS[1]
        return hashes ^ (hashes >> 31)
