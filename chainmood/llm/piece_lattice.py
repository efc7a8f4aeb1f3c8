"""Lattice-based subword segmentation, using a suffix array to find all piece occurrences.

Each occurrence of a piece is an edge between two text positions. Edges are relaxed in order of
end position, which determines the last piece of every prefix of the text.
"""

import math
from array import array
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from chainmood.llm.arrays import Ragged, sizes_to_offsets, concat_ranges
from chainmood.llm.piece_model import BPE, PieceModel
from chainmood.llm.suffixes import suffix_array

SEPARATOR = 0x110000
BLOCK_CHARACTERS = 2**18
LOCKSTEP_CHARACTERS = 64
PAIR_SLOTS = 1_048_573
MAX_CACHED_PAIRS = 500_000


class LatticeEdges(NamedTuple):
    """Edges ending in the text block at `start`, sorted by end position, then longest first.

    `offsets[i]` is the index of the first edge that ends with the block's character `i`.
    """

    start: int
    offsets: np.ndarray
    lengths: np.ndarray
    pieces: np.ndarray


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _sort_keys(rows: np.ndarray) -> np.ndarray:
    """Encode rows of code points as byte strings that preserve lexicographic order."""
    return np.ascontiguousarray(rows, ">u4").view(f"S{4 * rows.shape[1]}").ravel()


class BpePairCache(dict):
    """Cache of whether two pieces can be adjacent in BPE output, keyed by `left * stride + right`.

    A path is the BPE encoding of its text if and only if all its adjacent pairs are valid: the
    first merge across any boundary would also occur when encoding those two pieces in isolation.
    """

    def __init__(self, model: PieceModel):
        self.stride = len(model.pieces) + 1
        self._pieces = model.pieces
        self._scores = {
            piece: model.scores[n] for piece, n in model.text_pieces().items()
        }
        self._histories: dict[int, list] = {}
        self._recent = np.full(PAIR_SLOTS, -1)

    def verdicts(self, keys: np.ndarray) -> np.ndarray:
        """Look up a batch of keys through a direct-mapped cache of `2 * key + is_valid` entries."""
        entries = self._recent[keys % PAIR_SLOTS]
        if len(misses := np.flatnonzero(entries >> 1 != keys)):
            new, inverse = np.unique(keys[misses], return_inverse=True)
            self._recent[new % PAIR_SLOTS] = packed = 2 * new + [
                self[key] for key in new.tolist()
            ]
            entries[misses] = packed[inverse]
        return (entries & 1).astype(bool)

    def _history(self, piece_id: int) -> list[tuple[float, str, str]]:
        """Return each merge's score and pre-merge outer symbols, or [] for an unreachable piece."""
        if piece_id not in self._histories:
            symbols = list(self._pieces[piece_id])
            history = []
            while True:
                scores = [
                    self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)
                ]
                history.append(
                    (max(scores, default=-math.inf), symbols[0], symbols[-1])
                )
                if history[-1][0] == -math.inf:
                    break
                best = scores.index(history[-1][0])
                symbols[best : best + 2] = [symbols[best] + symbols[best + 1]]
            self._histories[piece_id] = history if len(symbols) == 1 else []
        return self._histories[piece_id]

    def _stay_apart(self, left: int, right: int) -> bool:
        gap_id = len(self._pieces)
        if right == gap_id or left == gap_id or not self._history(right):
            return right == gap_id or bool(self._history(right))
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        (left_score, _, left_sym), (right_score, right_sym, _) = next(left_steps), next(
            right_steps
        )
        while True:
            # On equal scores, the leftmost merge is applied first.
            boundary_score = self._scores.get(left_sym + right_sym, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                left_score, _, left_sym = next(left_steps)
            else:
                right_score, right_sym, _ = next(right_steps)

    def __missing__(self, key: int) -> bool:
        if len(self) >= MAX_CACHED_PAIRS:
            self.clear()
        self[key] = is_valid = self._stay_apart(*divmod(key, self.stride))
        return is_valid


class Segmenter:
    """Splits words into a model's pieces. Out-of-vocabulary characters become `gap` edges."""

    def __init__(self, model: PieceModel):
        vocab = dict(sorted(model.text_pieces().items()))
        self._gap = len(model.pieces)
        self._ids = np.array(list(vocab.values()))
        self._lengths = np.array([*map(len, model.pieces), 1], np.int32)
        self._width = max(map(len, vocab))
        char_mask = np.arange(self._width) < self._lengths[self._ids, None]
        lower_bounds = np.zeros(char_mask.shape, np.uint32)
        lower_bounds[char_mask] = _code_points("".join(vocab))
        self._lowest = _sort_keys(lower_bounds)
        self._highest = _sort_keys(np.where(char_mask, lower_bounds, SEPARATOR))
        self._characters = _code_points(
            "".join(piece for piece in vocab if len(piece) == 1)
        )
        self._byte_ids = np.array(model.byte_ids())
        self._scores = np.array([*model.scores, 0.0])
        self._neighbours = BpePairCache(model) if model.algorithm == BPE else None

    def segment(self, words: list[str]) -> Ragged:
        """Return the piece ids for each word."""
        word_ends = np.cumsum([len(word) for word in words], dtype=np.int64)
        text = np.insert(_code_points("".join(words)), word_ends, SEPARATOR)
        relax_edges = self._most_likely if self._neighbours is None else self._merged
        last_ids = np.full(len(text) + 1, self._gap, np.int32)
        relax_edges(self._edges(text), last_ids)
        piece_ends = self._path(last_ids)
        return self._spell_gaps(last_ids[piece_ends], text[piece_ends - 1])

    def _path(self, last_ids: np.ndarray) -> np.ndarray:
        """Backtrack from each gap by pointer jumping to find the selected pieces' end positions."""
        jumps = np.maximum(
            np.arange(len(last_ids), dtype=np.int32) - self._lengths[last_ids], 0
        )
        visited = last_ids == self._gap
        while not visited[targets := jumps[visited]].all():
            visited[targets], jumps = True, jumps[jumps]
        return np.flatnonzero(visited)[1:]

    def _edges(self, text: np.ndarray) -> Iterator[LatticeEdges]:
        """Yield lattice edges in blocks of bounded size, building one suffix array per block."""
        for start in range(0, len(text), BLOCK_CHARACTERS):
            overlap = min(start, self._width - 1)
            block = text[start - overlap : start + BLOCK_CHARACTERS]
            padded = np.pad(block, (0, self._width), constant_values=SEPARATOR)
            suffixes = suffix_array(padded, self._width)
            suffixes = suffixes[suffixes < len(block)]
            keys = _sort_keys(
                sliding_window_view(padded.astype(">u4"), self._width)[suffixes]
            )
            range_starts = np.searchsorted(keys, self._lowest)
            counts = np.searchsorted(keys, self._highest, "right") - range_starts

            gaps = np.flatnonzero(~np.isin(block, self._characters))
            starts = np.concatenate(
                (suffixes[concat_ranges(range_starts, counts)], gaps)
            )
            pieces = np.repeat(
                np.append(self._ids, self._gap), np.append(counts, len(gaps))
            )
            yield self._by_end(start, starts - overlap, pieces)

    def _by_end(
        self, block_start: int, starts: np.ndarray, pieces: np.ndarray
    ) -> LatticeEdges:
        lengths = self._lengths[pieces].astype(np.int64)
        packed = np.sort(
            (starts + lengths - 1) << 40 | (self._width - lengths) << 28 | pieces
        )
        packed = packed[np.searchsorted(packed, 0) :]
        pieces = packed & (2**28 - 1)
        offsets = sizes_to_offsets(np.bincount(packed >> 40))
        return LatticeEdges(block_start, offsets, self._lengths[pieces], pieces)

    def _merged(self, blocks: Iterator[LatticeEdges], last_ids: np.ndarray) -> None:
        """BPE: at each position, select the one edge that forms a valid pair with the prior piece.

        Steps one character at a time, vectorized across words. Long words finish in a scalar loop.
        """
        cache = self._neighbours
        stride = self._neighbours.stride
        last_ids_view = last_ids.data
        for start, offsets, lengths, pieces in blocks:
            gaps = np.flatnonzero(pieces[offsets[:-1]] == self._gap)
            run_starts = np.append(0, gaps + 1)
            sizes = np.append(gaps, len(offsets) - 1) - run_starts
            for char_idx in range(min(sizes.max(), LOCKSTEP_CHARACTERS)):
                positions = run_starts[sizes > char_idx] + char_idx
                ends = start + positions + 1
                edges = offsets[positions]
                while len(ends):
                    last_ids[ends] = ids = pieces[edges]
                    invalid = ~cache.verdicts(
                        last_ids[ends - lengths[edges]] * np.int64(stride) + ids
                    )
                    ends, edges = ends[invalid], edges[invalid] + 1

            remaining = concat_ranges(
                run_starts + LOCKSTEP_CHARACTERS,
                np.maximum(sizes - LOCKSTEP_CHARACTERS, 0),
            )
            length_view = lengths.data
            piece_view = pieces.data
            for end, edge in zip(
                (start + remaining + 1).tolist(), offsets[remaining].tolist()
            ):
                while not cache[
                    last_ids_view[end - length_view[edge]] * stride + piece_view[edge]
                ]:
                    edge += 1
                last_ids_view[end] = piece_view[edge]

    def _most_likely(
        self, blocks: Iterator[LatticeEdges], last_ids: np.ndarray
    ) -> None:
        """Unigram (Viterbi): select the edge with the best path score, or the longest on a tie."""
        totals = array("d", [0])
        for _, offsets, lengths, pieces in blocks:
            length_view, score_view = lengths.data, self._scores[pieces].data
            for lo, hi in pairwise(offsets.tolist()):
                scores = [
                    totals[-length_view[edge]] + score_view[edge]
                    for edge in range(lo, hi)
                ]
                last_ids[len(totals)] = pieces[
                    lo + scores.index(best_score := max(scores))
                ]
                totals.append(best_score)

    def _spell_gaps(self, pieces: np.ndarray, chars: np.ndarray) -> Ragged:
        """Split a path at the separators and apply UTF-8 byte fallback to the remaining gaps."""
        is_separator = chars == SEPARATOR
        is_unknown = (pieces == self._gap) & ~is_separator
        counts = (~is_separator).astype(np.int32)
        counts[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], chars[is_unknown], "right"
        )
        fallback_bytes = chars[is_unknown].tobytes().decode("utf-32-le").encode()
        ids = np.repeat(pieces, counts)
        ids[ids == self._gap] = self._byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
        return Ragged(ids, np.concatenate(([0], np.cumsum(counts)[is_separator])))
