"""Vectorized Smith-Waterman local alignment for batches of word sequence pairs."""

import numpy as np

from chainmood.llm.arrays import Ragged

MATCH, MISMATCH, GAP = 2, -1, -1


def _pad_rows(rows: Ragged, pad_value: int) -> np.ndarray:
    mask = np.arange(rows.sizes.max(initial=0)) < rows.sizes[:, None]
    padded = np.full(mask.shape, pad_value, rows.values.dtype)
    padded[mask] = rows.values
    return padded


def smith_waterman(
    items: Ragged, passages: Ragged
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the score, start and end of each item's best local alignment within its passage.

    Symbols 0 and 1 are reserved for padding. Only one row of each scoring matrix is kept in memory.
    Each cell packs its score with the alignment's start position, so no traceback is needed, and a
    cumulative maximum resolves all gaps along a row in one step.
    """
    left = _pad_rows(items, 0)
    right = _pad_rows(passages, 1)
    scale = right.shape[1] + 1
    initial_row = np.arange(scale)
    gap_penalties = initial_row * scale * GAP
    row = np.tile(initial_row, (len(items), 1))
    best, ends = np.zeros((2, len(items)), np.int64)
    for symbols in left.T:
        diag = row[:, :-1] + np.where(
            right == symbols[:, None], MATCH * scale, MISMATCH * scale
        )
        row = np.maximum(row + GAP * scale, initial_row)
        np.maximum(row[:, 1:], diag, out=row[:, 1:])
        row = np.maximum.accumulate(row - gap_penalties, axis=1) + gap_penalties
        row_max = row.max(axis=1)
        improved = row_max // scale > best // scale
        best[improved], ends[improved] = row_max[improved], row[improved].argmax(axis=1)
    return best // scale, best % scale, ends
