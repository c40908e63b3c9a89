"""Vectorized BK-trees over 64-bit values using Hamming distance, built and searched in batches.

Each node has at most one child per distance, and every value in that child's subtree is at that distance from the
node. By the triangle inequality, a query at distance `d` from a node can only have matches within `radius` under
edges `d - radius` to `d + radius` (Burkhard and Keller, 1973).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from halfstar.llm.arrays import sizes_to_offsets, concat_ranges

BITS = 64

# Entry `d` is a bitmask with one bit set for each of the edges 1 to `d`.
_EDGE_MASKS = np.array([(1 << distance) - 1 for distance in range(BITS + 1)], np.uint64)


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the number of differing bits for each pair of values."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_trees(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return each value's parent index within its tree. A tree's values must be distinct, and the first is the root.

    All pending values descend one level per iteration. The first value to reach an edge becomes the child on that
    edge, and the rest continue into its subtree.
    """
    roots = np.repeat(sizes_to_offsets(sizes)[:-1], sizes)
    parents = roots.copy()
    pending = np.flatnonzero(roots != np.arange(len(values)))
    while len(pending):
        edges = parents[pending] * (BITS + 1) + hamming_distances(
            values[pending], values[parents[pending]]
        )
        _, first_indices, inverse = np.unique(
            edges, return_index=True, return_inverse=True
        )
        children = pending[first_indices][inverse]
        still_pending = children != pending
        pending = pending[still_pending]
        parents[pending] = children[still_pending]
    return parents - roots


class BKForest:
    """A search index over the trees from `build_trees`, with each node's children sorted by distance."""

    def __init__(
        self, values: np.ndarray, parents: np.ndarray, sizes: np.ndarray
    ) -> None:
        self.values = values
        self.roots = sizes_to_offsets(sizes)[:-1]
        children = np.delete(np.arange(len(values)), self.roots)
        parents = (parents + np.repeat(self.roots, sizes))[children]
        edges = hamming_distances(values[children], values[parents])
        self._children = children[np.argsort(parents * (BITS + 1) + edges)]
        self._first_child = sizes_to_offsets(
            np.bincount(parents, minlength=len(values))
        )
        self._edge_bits = np.zeros(len(values), np.uint64)
        np.add.at(self._edge_bits, parents, _EDGE_MASKS[edges] - _EDGE_MASKS[edges - 1])

    def search(
        self, queries: np.ndarray, tree_ids: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query and value indices of the matches within `radius` in each query's tree, one level at a time."""
        query_ids = np.arange(len(queries))
        nodes = self.roots[tree_ids]
        while len(query_ids):
            distances = hamming_distances(queries[query_ids], self.values[nodes])
            yield query_ids[distances <= radius], nodes[distances <= radius]
            n_skipped = self._count_edges(nodes, distances - radius - 1)
            n_candidates = self._count_edges(nodes, distances + radius) - n_skipped
            query_ids = np.repeat(query_ids, n_candidates)
            nodes = self._children[
                concat_ranges(self._first_child[nodes] + n_skipped, n_candidates)
            ]

    def _count_edges(self, nodes: np.ndarray, max_distance: np.ndarray) -> np.ndarray:
        return np.bitwise_count(
            self._edge_bits[nodes] & _EDGE_MASKS.take(max_distance, mode="clip")
        ).astype(np.int64)
