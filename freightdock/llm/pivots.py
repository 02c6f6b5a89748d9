"""Pivot selection and search-depth calibration for a permutation index."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

# A vector is encoded as its PERMUTATION_LENGTH nearest pivots and indexed under the first POSTINGS.
PERMUTATION_LENGTH = 32
POSTINGS = 4

_DISTANCES_PER_BATCH = 1 << 22
# Maximum number of earlier candidates that a pivot candidate is compared with.
_RIVALS = 1024


@dataclass(frozen=True)
class Pivots:
    """Pivots and search parameters for vectors of the same dimension.

    A query reads the inverted files of its ``files_read`` nearest pivots, then reranks a fraction
    ``rerank_share`` of the candidates by exact distance.
    """

    points: np.ndarray
    files_read: int = 1
    rerank_share: float = 1.0

    @classmethod
    def among(cls, sample: np.ndarray, count: int) -> Pivots:
        """Select the first ``count`` sample vectors, skipping near-duplicates of earlier ones."""
        reference = cls(sample[:_RIVALS])
        min_distances = np.empty(len(sample))
        for rows, distances in reference.distances(sample):
            is_earlier = (
                np.arange(len(reference.points)) < np.arange(len(sample))[rows, None]
            )
            min_distances[rows] = distances.min(
                axis=1, where=is_earlier, initial=np.inf
            )
        p90_distance = (
            np.quantile(min_distances[1:], 0.9) if len(min_distances) > 1 else 0
        )
        return cls(
            np.vstack(
                [sample[0], sample[1:][min_distances[1:] > max(p90_distance / 100, 0)]]
            )[:count]
        )

    def calibrated(
        self,
        probes: np.ndarray,
        true_neighbours: list[np.ndarray],
        sample: np.ndarray,
        recall: float,
    ) -> Pivots:
        """Return a copy tuned to reach the target ``recall`` on the probes' ``true_neighbours``.

        The allowed misses are split evenly between unread inverted files and the footrule cutoff.
        ``sample`` approximates the candidates that a true neighbour has to outrank.
        """
        sample_perms = self.permutations(sample)
        first_hit_ranks = [0]
        depths = [0.0]
        for ranks, vectors in zip(self.ranks(probes), true_neighbours):
            targets = ranks[self.permutations(vectors)]
            first_hit_ranks.extend(targets[:, :POSTINGS].min(axis=1))
        files_read = math.ceil(np.quantile(first_hit_ranks, (1 + recall) / 2)) + 1
        for ranks, vectors in zip(self.ranks(probes), true_neighbours):
            candidates = ranks[
                sample_perms[ranks[sample_perms[:, :POSTINGS]].min(axis=1) < files_read]
            ]
            targets = footrule_distance(ranks[self.permutations(vectors)])
            target_ranks = np.searchsorted(
                np.sort(footrule_distance(candidates)), targets, "right"
            )
            depths.extend((target_ranks + 1) / (len(candidates) + 1))
        rerank_share = float(np.quantile(depths, (1 + recall) / 2))
        return replace(self, files_read=files_read, rerank_share=rerank_share)

    def permutations(self, vectors: np.ndarray) -> np.ndarray:
        """Return the indices of each vector's nearest pivots, sorted by distance."""
        length = min(PERMUTATION_LENGTH, len(self.points))
        permutations = np.empty((len(vectors), length), np.int32)
        for rows, distances in self.distances(vectors):
            nearest = np.argpartition(distances, length - 1, axis=1)[:, :length]
            order = np.lexsort(
                [nearest, np.take_along_axis(distances, nearest, axis=1)]
            )
            permutations[rows] = np.take_along_axis(nearest, order, axis=1)
        return permutations

    def ranks(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the distance rank of every pivot for each query."""
        for _, distances in self.distances(queries):
            for order in np.argsort(distances, axis=1):
                ranks = np.empty(len(order), np.int32)
                ranks[order] = np.arange(len(order))
                yield ranks

    def distances(self, vectors: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield (row slice, squared distances to all pivots) in batches of bounded size."""
        centre, points, pivot_sq_norms = self._centred
        batch_size = _DISTANCES_PER_BATCH // len(points) + 1
        for start in range(0, len(vectors), batch_size):
            batch = vectors[start : start + batch_size] - centre
            sq_norms = np.square(batch).sum(axis=1, keepdims=True)
            yield slice(
                start, start + batch_size
            ), batch @ points.T * -2 + pivot_sq_norms + sq_norms

    @cached_property
    def _centred(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        centre = np.median(self.points, axis=0)
        return centre, self.points - centre, np.square(self.points - centre).sum(axis=1)


def footrule_distance(positions: np.ndarray) -> np.ndarray:
    """Compute Spearman's footrule for each permutation, given the query's ranks of its pivots."""
    return np.abs(positions - np.arange(positions.shape[1], dtype=np.int32)).sum(axis=1)
