"""Suffix array construction by prefix doubling."""

from collections.abc import Iterator

import numpy as np


def prefix_ranks(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """Rank all suffixes by their first 1, 2, 4, ... symbols, until all ranks are unique."""
    ranks, prefix_length = symbols.astype(np.int64), 1
    yield ranks
    while prefix_length < len(ranks):
        pair_keys = ranks * (int(ranks.max()) + 2)
        pair_keys[:-prefix_length] += ranks[prefix_length:] + 1
        unique_keys, ranks = np.unique(pair_keys, return_inverse=True)
        yield ranks
        if len(unique_keys) == len(ranks):
            return
        prefix_length *= 2


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the start indices of all suffixes, sorted by at least their first `depth` symbols.

    Prefixes are doubled by packing two keys into one, and re-ranked only when that would overflow.
    """
    is_present = np.bincount(symbols) > 0
    keys = np.cumsum(is_present)[symbols]
    prefix_length = 1
    while prefix_length < min(depth, len(keys)):
        if keys.max() >= 2**31:
            keys = np.unique(keys, return_inverse=True)[1] + 1
        pair_keys = keys * (int(keys.max()) + 1)
        pair_keys[:-prefix_length] += keys[prefix_length:]
        keys, prefix_length = pair_keys, 2 * prefix_length
    return np.argsort(keys)


def suffix_array_with_lcp(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the full suffix array and each suffix's longest common prefix length with the next.

    The last symbol must be a unique sentinel.
    """
    ranks_by_level = list(prefix_ranks(symbols))
    order = np.argsort(ranks_by_level[-1])
    lcp = np.zeros(len(order) - 1, np.int64)
    for level, ranks in reversed(list(enumerate(ranks_by_level[:-1]))):
        lcp += (ranks[order[:-1] + lcp] == ranks[order[1:] + lcp]) * (1 << level)
    return order, lcp
