"""Compressed full-text index over one shard of passages, with vectorized batch search."""

import numpy as np

from chainmood.llm.arrays import Ragged, sizes_to_offsets
from chainmood.llm.suffixes import suffix_array_with_lcp

LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class BitVector:
    """Packed bit vector with a cumulative popcount per 64-bit word for O(1) rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.concatenate((bits, np.zeros(64 - len(bits) % 64, bool)))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones = sizes_to_offsets(np.bitwise_count(self._words)).astype(np.int32)
        self.zeros = len(bits) - int(self._ones[-1])

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        masked_words = self._words.take(word_idx) & LOW_BIT_MASKS.take(positions & 63)
        return self._ones.take(word_idx) + np.bitwise_count(masked_words)


class WaveletTree:
    """Wavelet tree over small integers, with one bit vector per level (wavelet matrix layout)."""

    def __init__(self, values: np.ndarray, max_value: int):
        self._levels = []
        values = values.astype(np.min_scalar_type(max_value))
        for shift in reversed(range(max_value.bit_length())):
            bits = (values >> shift & 1).astype(bool)
            self._levels.append((shift, BitVector(bits)))
            values = np.concatenate((values.compress(~bits), values.compress(bits)))

    def _descend(self, values: np.ndarray, positions: np.ndarray):
        for shift, level in self._levels:
            go_right = values >> shift & 1
            ones = level.ones_before(positions)
            zeros = positions - ones
            positions = zeros + go_right * (level.zeros + ones - zeros)
            yield go_right, zeros, positions

    def leaf_places(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each value's leaf offset plus its rank (occurrences before the given position)."""
        for _, _, positions in self._descend(values, positions):
            pass
        return positions

    def count_below(self, values: np.ndarray, intervals: np.ndarray) -> np.ndarray:
        """Count the entries in `[intervals[0], intervals[1])` that are less than each value."""
        steps = self._descend(values, intervals)
        return sum(go_right * (zeros[1] - zeros[0]) for go_right, zeros, _ in steps)


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each entry's previous smaller value, or 0. `values[0]` must be 0."""
    nearest = np.where(values > 0, np.arange(len(values)) - 1, 0)
    pending = np.flatnonzero(values)
    while len(pending := pending[values[nearest[pending]] >= values[pending]]):
        nearest[pending] = nearest[nearest[pending]]
    return nearest.astype(np.int32)


class FMIndex:
    """FM-index over passages of positive symbols, each tagged with an integer owner id.

    The text and suffix array are not stored: one wavelet tree holds the Burrows-Wheeler transform
    and another holds the owner of each suffix. On a mismatch, the longest common prefix (LCP) array
    lets backward search shorten its match and continue (Ohlebusch, Gog and Kügel, 2010).
    """

    def __init__(self, passages: Ragged, owner_ids: np.ndarray):
        text = np.insert(passages.values.astype(np.int64), passages.offsets[1:], 0)
        self._size = len(text)
        max_symbol = int(text.max())
        with_unique_sentinels = text + len(passages)
        with_unique_sentinels[text == 0] = np.arange(len(passages))
        suffixes, lcp = suffix_array_with_lcp(with_unique_sentinels)

        self._transform = WaveletTree(text[suffixes - 1], max_symbol)
        alphabet = np.arange(max_symbol + 1)
        leaf_offsets = self._transform.leaf_places(alphabet, np.zeros_like(alphabet))
        self._leaf_to_row = sizes_to_offsets(np.bincount(text))[:-1] - leaf_offsets

        self._owners, owner_ranks = np.unique(owner_ids, return_inverse=True)
        suffix_owner_ranks = np.repeat(owner_ranks, passages.sizes + 1)[suffixes]
        self._suffix_owners = WaveletTree(suffix_owner_ranks, len(self._owners))

        self._overlaps = np.pad(lcp, 1).astype(np.min_scalar_type(lcp.max(initial=0)))
        next_smaller = self._size - _previous_smaller(self._overlaps[::-1])[::-1]
        self._enclosing = np.stack((_previous_smaller(self._overlaps), next_smaller))

    def matching_statistics(
        self, queries: Ragged, query_owner_ids: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each query position.

        A query only matches passages whose owner id is less than its own. Queries are scanned
        right to left and must not contain symbols greater than the largest indexed symbol.
        """
        match_lengths = np.zeros(len(queries.values), np.int64)
        positions, starts = queries.offsets[1:] - 1, queries.offsets[:-1]
        limits = np.searchsorted(self._owners, query_owner_ids)
        rows = np.tile([[0], [self._size]], len(queries))
        lengths = np.zeros(len(queries), np.int64)
        while len(active := np.flatnonzero(positions >= starts)):
            positions, starts, limits, rows, lengths = (
                state.take(active, axis=-1)
                for state in (positions, starts, limits, rows, lengths)
            )
            symbols = queries.values[positions].astype(np.int64)
            extended = (
                self._transform.leaf_places(symbols, rows) + self._leaf_to_row[symbols]
            )
            found = self._suffix_owners.count_below(limits, extended) > 0
            bound = np.where(self._overlaps[rows[0]] >= self._overlaps[rows[1]], *rows)
            should_advance = found | (lengths == 0)
            rows = np.where(found, extended, self._enclosing.take(bound, axis=1))
            match_lengths[positions] = lengths = np.where(
                found, lengths + 1, self._overlaps[bound]
            )
            positions = positions - should_advance
        return match_lengths
