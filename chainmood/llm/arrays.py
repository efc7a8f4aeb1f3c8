"""NumPy utilities for vectorized processing of document batches."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Odd 64-bit multipliers: the golden ratio constant and the two SplitMix64 finalizer constants.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values so that all bits are well mixed."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(MIX_MULTIPLIERS[0])
    mixed ^= mixed >> 27
    mixed *= np.uint64(MIX_MULTIPLIERS[1])
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most `limit`. An oversized item gets its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by any half-open interval."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def span_hashes(
    hashes: np.ndarray, starts: np.ndarray, sizes, base: int = GOLDEN_GAMMA
) -> np.ndarray:
    """Compute a polynomial hash of each span of `hashes`, at a cost independent of span length."""
    powers = np.cumprod(np.full(len(hashes), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(hashes), pow(base, -1, 2**64), np.uint64))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return mix64(
        (prefix_sums[starts + sizes] - prefix_sums[starts]) * inverse_powers[starts]
    )


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, list_array: pa.Array) -> "Ragged":
        """Build from an Arrow list array, treating nulls as empty rows."""
        sizes = list_array.value_lengths().fill_null(0).to_numpy()
        return cls(
            list_array.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets, self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in `values`."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def sums(self, data: np.ndarray, dtype=np.float64) -> np.ndarray:
        """Return per-row sums of `data`, which has one entry per element of `values`."""
        totals = np.zeros((len(self), *data.shape[1:]), dtype)
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            data, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def windows(self, size: int) -> "Ragged":
        """Return the start positions in `values` of each row's sliding windows of length `size`."""
        counts = np.maximum(self.sizes - size + 1, 0)
        return Ragged(
            concat_ranges(self.offsets[:-1], counts), sizes_to_offsets(counts)
        )


class HashSet:
    """Sorted distinct hashes, with a bitmap prefilter that skips binary search for most misses."""

    SLOT_BITS = 20

    def __init__(self, hashes: np.ndarray):
        sorted_keys = np.sort(hashes)
        self.keys = np.delete(
            sorted_keys, np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
        )
        self._taken = np.zeros(1 << self.SLOT_BITS, bool)
        self._taken[self._slots(self.keys)] = True

    def __reduce__(self):
        return type(self), (self.keys,)

    def __len__(self) -> int:
        return len(self.keys)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & ((1 << self.SLOT_BITS) - 1)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up hashes and return the indices of the matches in `hashes` and in `keys`."""
        query_idx = np.flatnonzero(self._taken[self._slots(hashes)])
        key_idx = np.minimum(
            np.searchsorted(self.keys, hashes[query_idx]), len(self) - 1
        )
        found = self.keys[key_idx] == hashes[query_idx]
        return query_idx[found], key_idx[found]
