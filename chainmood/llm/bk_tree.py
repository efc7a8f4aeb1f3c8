"""BK-trees over 64-bit fingerprints, built and searched one level at a time."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from chainmood.llm.arrays import concat_ranges

NUM_DISTANCES = 65
MAX_FRONTIER = 2**16


class BKForest(NamedTuple):
    """One BK-tree per bucket, stored in flat arrays with one entry per node.

    A node's incoming edge is encoded as `parent * 65 + Hamming distance to the parent`. `edges`
    holds these keys in sorted order and `children` holds the corresponding nodes. Roots have edge
    key -1 and come first, ordered by bucket.
    """

    buckets: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, buckets: np.ndarray, fingerprints: np.ndarray) -> "BKForest":
        """Insert all fingerprints. The first on each edge becomes the child; the rest go below it."""
        order = np.lexsort((fingerprints, buckets))
        buckets = buckets[order]
        fingerprints = fingerprints[order]
        parents = np.searchsorted(buckets, buckets)
        pending = np.flatnonzero(parents != np.arange(len(order)))
        parents = parents[pending]
        edges = np.full(len(order), -1)
        while len(pending):
            distances = _hamming_distance(fingerprints[pending], fingerprints[parents])
            edges[pending] = parents * NUM_DISTANCES + distances
            _, first_idx, inverse = np.unique(
                edges[pending], return_index=True, return_inverse=True
            )
            parents = pending[first_idx][inverse]
            still_pending = parents != pending
            pending = pending[still_pending]
            parents = parents[still_pending]
        children = np.argsort(edges, kind="stable")
        return cls(buckets, fingerprints, edges[children], children)

    def search(
        self, buckets: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query, node) indices for same-bucket matches within `radius`.

        By the triangle inequality, only edges within `radius` of the query's distance to a node
        need to be traversed.
        """
        roots = np.minimum(
            np.searchsorted(self.buckets, buckets), len(self.buckets) - 1
        )
        queries = np.flatnonzero(self.buckets[roots] == buckets)
        stack = [(queries, roots[queries])]
        while stack:
            queries, nodes = stack.pop()
            distances = _hamming_distance(
                fingerprints[queries], self.fingerprints[nodes]
            )
            if (within_radius := distances <= radius).any():
                yield queries[within_radius], nodes[within_radius]
            min_edges = nodes * NUM_DISTANCES + np.maximum(distances - radius, 0)
            max_edges = nodes * NUM_DISTANCES + np.minimum(
                distances + radius, NUM_DISTANCES - 1
            )
            starts = np.searchsorted(self.edges, min_edges)
            counts = np.searchsorted(self.edges, max_edges, "right") - starts
            queries = np.repeat(queries, counts)
            nodes = self.children[concat_ranges(starts, counts)]
            for offset in range(0, len(queries), MAX_FRONTIER):
                chunk = slice(offset, offset + MAX_FRONTIER)
                stack.append((queries[chunk], nodes[chunk]))


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
