"""BK-trees over 64-bit fingerprints, with multiple trees stored in shared arrays."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from freightdock.llm.tasks import concat_ranges

# An edge is encoded as ``parent * _NUM_EDGE_LABELS + distance``.
_NUM_EDGE_LABELS = 65
# Maximum node visits per search batch, across all queries, to bound memory usage.
_VISITS_PER_STEP = 1 << 16


class BKForest(NamedTuple):
    """A forest of BK-trees, with nodes sorted by tree ID (root first) and sorted ``edges``.

    A node has at most one child per Hamming distance, and that child's entire subtree is at this
    distance from the node. ``children`` holds the target node of each edge.
    """

    trees: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, tree_ids: np.ndarray, fingerprints: np.ndarray) -> BKForest:
        """Build all trees level by level, inserting ``fingerprints[i]`` into ``tree_ids[i]``."""
        order = np.lexsort((fingerprints, tree_ids))
        tree_ids = tree_ids[order]
        fingerprints = fingerprints[order]
        parents = np.searchsorted(tree_ids, tree_ids)
        pending = np.flatnonzero(parents != np.arange(len(tree_ids)))
        parent_edges = np.full(len(tree_ids), -1)
        while len(pending):
            parent_idx = parents[pending]
            edges = parent_idx * _NUM_EDGE_LABELS + _hamming_distance(
                fingerprints[pending], fingerprints[parent_idx]
            )
            unique_edges, first_idx, inverse = np.unique(
                edges, return_index=True, return_inverse=True
            )
            parent_edges[pending[first_idx]] = unique_edges
            parents[pending] = pending[first_idx][inverse]
            pending = np.delete(pending, first_idx)
        children = np.argsort(parent_edges)[np.count_nonzero(parent_edges < 0) :]
        return cls(tree_ids, fingerprints, parent_edges[children], children)

    def search(
        self, tree_ids: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, node indices) for matches within ``radius``.

        Each query searches only its own tree. By the triangle inequality, a query at distance ``d``
        from a node only needs to follow edges labelled ``d - radius`` to ``d + radius``.
        """
        roots = np.searchsorted(self.trees, tree_ids).clip(max=len(self.trees) - 1)
        valid_queries = np.flatnonzero(self.trees[roots] == tree_ids)
        stack = [(valid_queries, roots[valid_queries])]
        while stack:
            queries, nodes = stack.pop()
            distance = _hamming_distance(
                fingerprints[queries], self.fingerprints[nodes]
            )
            yield queries[distance <= radius], nodes[distance <= radius]
            min_label = (distance - radius).clip(min=0)
            max_label = (distance + radius).clip(max=64)
            first_edge = np.searchsorted(
                self.edges, nodes * _NUM_EDGE_LABELS + min_label
            )
            num_edges = (
                np.searchsorted(
                    self.edges, nodes * _NUM_EDGE_LABELS + max_label, "right"
                )
                - first_edge
            )
            queries = np.repeat(queries, num_edges)
            nodes = self.children[concat_ranges(first_edge, num_edges)]
            for start in range(0, len(nodes), _VISITS_PER_STEP):
                batch = slice(start, start + _VISITS_PER_STEP)
                stack.append((queries[batch], nodes[batch]))


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
