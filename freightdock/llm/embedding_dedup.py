"""Detect near-duplicate embeddings with collision-counting locality-sensitive hashing (LSH).

Unit vectors are projected onto many random directions and sorted along each. Two vectors collide on
a projection if one lies in the window centred on the other. Similar vectors collide on most
projections and dissimilar ones on few, so cosine similarity is computed only for pairs that reach a
minimum collision count, calibrated to the target recall.

A window contains a fixed fraction of all vectors, so the search is quadratic in label size. Large
labels are therefore partitioned into cells by random hyperplanes through the label's centre, with
enough independent rounds (``division``) for similar vectors to share a cell. Oversized cells are
split into parts and searched pairwise. Only ids and quantized projections are shuffled to the
cells; full vectors are joined back only for rows in a candidate pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightdock.llm.groups import with_component, split_large_buckets
from freightdock.llm.tasks import Batches, map_batches, map_groups, sizes_to_offsets
from freightdock.llm.vectors import to_list_array, to_matrix, is_valid_vector
from freightdock.operators.components import union_components
from freightdock.operators.skew import join_small_aggregate, skew_join
from freightdock.runtime import materialise

# Quantization steps per half window. Projections are rounded down to a whole step.
_STEPS = 16
# Minimum distance from the hyperplanes' centre to any unit vector, in multiples of the threshold
# distance. This bounds the angle that a matching pair subtends at the centre.
_CLEARANCE = 1.25
_MAX_CUTS = 48
_QUERIES_PER_BATCH = 512
_COMPONENTS_PER_BATCH = 1 << 20
_VECTOR_SPACE_KEYS = ["label", "length"]
_TILE_KEYS = [*_VECTOR_SPACE_KEYS, "division", "cell", "low", "high"]
_LINKED_NODES_SCHEMA = "node bigint, root bigint, n_links bigint"


@dataclass(frozen=True)
class CollisionSearch:
    """Finds each pair with cosine similarity >= ``threshold`` with probability >= ``recall``.

    The window half-width is ``window`` times the threshold distance. The false-negative budget is
    split evenly between collision counting and partitioning into cells of about ``cell_rows`` rows.
    """

    threshold: float = 0.98
    recall: float = 0.9999
    projections: int = 48
    window: float = 2.0
    cell_rows: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie strictly between 0 and 1")

    @property
    def distance(self) -> float:
        """Euclidean distance between two unit vectors at the similarity threshold."""
        return math.sqrt(2 - 2 * self.threshold)

    @property
    def min_collisions(self) -> int:
        """Highest collision count cutoff that meets the recall target for a pair at the threshold.

        The pair's difference on a Gaussian projection is normal, so its collision count is binomial.
        """
        p_collision = math.erf(self.window / math.sqrt(2))
        n = self.projections
        p_miss = 0.0
        for count in range(n):
            p_miss += (
                math.comb(n, count)
                * p_collision**count
                * (1 - p_collision) ** (n - count)
            )
            if p_miss > (1 - self.recall) / 2:
                return count
        return n

    def marks(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the quantized projections of unit vectors. Quantization never loses a collision."""
        scaled = (
            self._project(unit_vectors, self.projections)
            * _STEPS
            / (self.window * self.distance)
        )
        return np.floor(scaled).clip(-(1 << 14), 1 << 14).astype(np.int16)

    def candidates(
        self, queries: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of pairs whose ``marks`` collide at least ``min_collisions`` times."""
        rank_type = np.min_scalar_type(2 * len(targets))
        counts = np.zeros(
            (len(queries), len(targets)), np.min_scalar_type(self.projections)
        )
        for query_values, target_values in zip(queries.T, targets.T):
            order = np.argsort(target_values)
            ranks = np.argsort(order).astype(rank_type)
            start = np.searchsorted(target_values[order], query_values - _STEPS).astype(
                rank_type
            )
            end = np.searchsorted(
                target_values[order], query_values + _STEPS, "right"
            ).astype(rank_type)
            # Unsigned subtraction wraps for ranks below the window, so one comparison checks both bounds.
            counts += ranks - start[:, None] < (end - start)[:, None]
        return np.nonzero(counts >= self.min_collisions)

    def cells(
        self, unit_vectors: np.ndarray, mean: np.ndarray, label_size: int
    ) -> pa.ListArray:
        """Return each unit vector's cell id per partitioning round, given the mean of its label.

        Pairs farther from the hyperplanes' centre subtend a smaller angle and are less likely to be
        separated, so distant vectors need fewer rounds than those close to the centre.
        """
        centre, num_planes = self._planes(mean, label_size)
        centred = unit_vectors - centre
        num_rounds = self._divisions(np.linalg.norm(centred, axis=1), num_planes)
        offsets = sizes_to_offsets(num_rounds)
        cells = np.empty(num_rounds.sum(), np.int64)
        for round_id in range(num_rounds.max()):
            sign_bits = (
                self._project(centred[num_rounds > round_id], num_planes, round_id + 1)
                > 0
            )
            cells[offsets[:-1][num_rounds > round_id] + round_id] = sign_bits @ (
                1 << np.arange(num_planes)
            )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), cells)

    def _planes(self, mean: np.ndarray, label_size: int) -> tuple[np.ndarray, int]:
        """Return the centre that a label's hyperplanes pass through, and their number per round."""
        mean_norm = float(np.linalg.norm(mean))
        offset = min(mean_norm, max(1 - _CLEARANCE * self.distance, 0))
        bias_sq = (mean_norm - offset) ** 2
        variance = max(1 - mean_norm**2, 1e-9)
        p_same_side = 1 - math.acos(bias_sq / (bias_sq + variance)) / math.pi
        num_planes = min(
            max(math.ceil(math.log(self.cell_rows / label_size, p_same_side)), 0),
            _MAX_CUTS,
        )
        fraction_compared = (
            self._divisions(np.sqrt([bias_sq + variance]), num_planes)[0]
            * p_same_side**num_planes
        )
        return mean * (offset / mean_norm if mean_norm else 0), (
            num_planes if fraction_compared < 1 else 0
        )

    def _divisions(self, radii: np.ndarray, num_planes: int) -> np.ndarray:
        """Return the rounds needed to meet the recall target at each distance from the centre."""
        if not num_planes:
            return np.ones(len(radii), np.int64)
        max_angle = 2 * math.asin(max(1 / _CLEARANCE, self.distance) / 2)
        angles = np.arcsin((self.distance / radii).clip(max=1)).clip(max=max_angle)
        p_same_cell = (1 - angles / math.pi) ** num_planes
        return np.ceil(math.log((1 - self.recall) / 2) / np.log1p(-p_same_cell)).astype(
            np.int64
        )

    def _project(
        self, vectors: np.ndarray, num_projections: int, stream: int = 0
    ) -> np.ndarray:
        rng = np.random.default_rng([self.seed, stream])
        return vectors @ rng.standard_normal((vectors.shape[1], num_projections))


def group_similar_embeddings(
    vectors: DataFrame, search: CollisionSearch = CollisionSearch()
) -> DataFrame:
    """Group ``vectors`` (``vec_id``, ``embedding``, ``label``) by cosine similarity within a label.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of other directly linked rows),
    ``component_id`` (smallest id in the connected component) and ``kept`` (whether the row has that
    id). Identical vectors are deduplicated before the search and are always linked.

    A row has no links if its id or label is null, or its vector is null, zero or non-finite.
    Vectors of different dimensions never link. Repeated rows count as duplicates of each other.
    Other columns are ignored, and empty input produces empty output.
    """
    is_valid = is_valid_vector() & F.col("label").isNotNull()
    # Two 64-bit hashes form a 128-bit join key, which avoids joining on the vectors themselves.
    digest = F.array(
        *(F.xxhash64(F.lit(salt), "label", "embedding") for salt in (0, 1))
    )
    valid_rows = vectors.filter(is_valid).select("vec_id", "label", "embedding")
    valid_rows = valid_rows.withColumn("digest", digest)
    unique_vectors = materialise(
        valid_rows.groupBy("digest", "label", "embedding")
        .agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"))
        .withColumns(
            {"node": F.monotonically_increasing_id(), "length": F.size("embedding")}
        )
    )
    linked_nodes = materialise(_find_linked_nodes(unique_vectors, search))
    degrees = linked_nodes.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = with_component(
        unique_vectors.drop("embedding"), linked_nodes.select("node", "root")
    )
    components = components.join(degrees, "node", "left")
    clustered = skew_join(
        valid_rows.select("vec_id", "digest"), components, ["digest"], "inner"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) + copies - 1 AS n_links",
        "leader AS component_id",
    )
    invalid_rows = vectors.filter(~is_valid).selectExpr("vec_id", "0L", "vec_id")
    return clustered.union(invalid_rows).withColumn(
        "kept", F.expr("vec_id <=> component_id")
    )


def _find_linked_nodes(unique_vectors: DataFrame, search: CollisionSearch) -> DataFrame:
    """Return the tile-local ``n_links`` and ``root`` of each linked node in each tile."""
    tiled = _assign_tiles(unique_vectors, search)
    candidates = map_groups(
        tiled,
        _TILE_KEYS,
        partial(_filter_candidate_rows, search=search),
        tiled.schema.toDDL(),
    )
    with_vectors = candidates.join(
        unique_vectors.select("node", "copies", "embedding"), "node"
    )
    return map_groups(
        with_vectors,
        _TILE_KEYS,
        partial(_link_verified_pairs, search=search),
        _LINKED_NODES_SCHEMA,
    )


def _assign_tiles(unique_vectors: DataFrame, search: CollisionSearch) -> DataFrame:
    """Assign nodes and their ``marks`` to tiles: whole cells, or pairs of parts of oversized ones."""
    with_stats = join_small_aggregate(
        unique_vectors,
        _large_labels(unique_vectors, search.cell_rows),
        _VECTOR_SPACE_KEYS,
        "left",
    )
    with_stats = with_stats.select(
        *_VECTOR_SPACE_KEYS, "node", "embedding", "mean", "rows", "first_node"
    )
    schema = with_stats.select(*_VECTOR_SPACE_KEYS, "node").schema.toDDL()
    schema += ", marks array<smallint>, cells array<bigint>"
    with_cells = materialise(
        map_batches(with_stats, partial(_assign_cells, search=search), schema)
    )
    exploded = with_cells.select("*", F.posexplode("cells").alias("division", "cell"))
    exploded = exploded.withColumn("earlier", F.expr("slice(cells, 1, division)")).drop(
        "cells"
    )
    return (
        split_large_buckets(exploded, _TILE_KEYS[:-2], "node", 4 * search.cell_rows)
        .withColumn("other", F.expr("explode(sequence(0L, parts - 1))"))
        .withColumns(
            {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
        )
        .drop("parts", "other")
    )


def _large_labels(unique_vectors: DataFrame, cell_rows: int) -> DataFrame:
    """Return ``rows``, ``first_node`` and the ``mean`` unit vector of labels above ``cell_rows``."""
    large_labels = (
        unique_vectors.groupBy(*_VECTOR_SPACE_KEYS)
        .count()
        .filter(F.col("count") > cell_rows)
    )
    norm = "sqrt(aggregate(embedding, 0D, (total, value) -> total + double(value) * value)) AS norm"
    axis_mean = F.expr("coalesce(avg(try_divide(value, norm)), 0) AS mean")
    axis_stats = (
        join_small_aggregate(
            unique_vectors, large_labels, _VECTOR_SPACE_KEYS, "left_semi"
        )
        .selectExpr("*", norm)
        .selectExpr(
            *_VECTOR_SPACE_KEYS,
            "node",
            "norm",
            "posexplode(embedding) AS (axis, value)",
        )
        .groupBy(*_VECTOR_SPACE_KEYS, "axis")
        .agg(F.count("*").alias("rows"), F.min("node").alias("first_node"), axis_mean)
    )
    mean = F.sort_array(F.collect_list(F.struct("axis", "mean")))["mean"]
    return axis_stats.groupBy(*_VECTOR_SPACE_KEYS, "rows", "first_node").agg(
        mean.alias("mean")
    )


def _l2_normalize(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = to_matrix(vectors)
    # Scale first to avoid overflow or underflow when squaring very large or very small components.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_cells(batches: Batches, search: CollisionSearch) -> Batches:
    """Replace vectors with ``marks`` and ``cells``, batching small labels of the same dimension."""
    for batch in batches:
        label_ids = batch["first_node"].fill_null(-1).to_numpy()
        group_keys = np.column_stack([batch["length"].to_numpy(), label_ids])
        for group_key in np.unique(group_keys, axis=0):
            group = batch.filter((group_keys == group_key).all(axis=1))
            unit_vectors = _l2_normalize(group["embedding"])
            mean = np.array(group["mean"][0].as_py() or np.zeros(unit_vectors.shape[1]))
            cells = search.cells(unit_vectors, mean, group["rows"][0].as_py() or 1)
            key_columns = group.select([*_VECTOR_SPACE_KEYS, "node"])
            projections = to_list_array(search.marks(unit_vectors))
            yield key_columns.append_column("marks", projections).append_column(
                "cells", cells
            )


def _filter_candidate_rows(tile: pa.Table, search: CollisionSearch) -> pa.Table:
    """Return the rows of a tile that belong to at least one candidate pair."""
    is_candidate = np.zeros(len(tile), bool)
    for pairs in _candidate_pairs(tile, search):
        is_candidate[pairs] = True
    return tile.filter(is_candidate)


def _link_verified_pairs(tile: pa.Table, search: CollisionSearch) -> pa.Table:
    """Link a tile's candidate pairs that meet the cosine threshold, in batches to bound memory."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    unit_vectors = _l2_normalize(tile["embedding"])
    root = np.arange(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    for candidates in _candidate_pairs(tile, search):
        num_batches = (
            candidates.shape[1] * unit_vectors.shape[1] // _COMPONENTS_PER_BATCH + 1
        )
        for pairs in np.array_split(candidates, num_batches, axis=1):
            similarities = np.einsum(
                "ij,ij->i", unit_vectors[pairs[0]], unit_vectors[pairs[1]]
            )
            left, right = pairs[:, similarities >= search.threshold]
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])
            root = union_components(root, left, right)
    return pa.table({"node": nodes, "root": nodes[root], "n_links": n_links}).filter(
        n_links > 0
    )


def _candidate_pairs(tile: pa.Table, search: CollisionSearch) -> Iterator[np.ndarray]:
    """Yield pairs with enough collisions, skipping those that shared a cell in an earlier round."""
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    projections = to_matrix(tile["marks"], np.int16)
    previous_cells = to_matrix(tile["earlier"], np.int64)
    queries, targets = (
        np.flatnonzero(tile["part"].to_numpy() == part) for part in (low, high)
    )
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        query_batch = queries[start : start + _QUERIES_PER_BATCH]
        target_batch = targets[start * (low == high) :]
        query_indices, target_indices = search.candidates(
            projections[query_batch], projections[target_batch]
        )
        pairs = np.stack([query_batch[query_indices], target_batch[target_indices]])
        pairs = pairs[:, (low < high) | (pairs[0] < pairs[1])]
        for cells in previous_cells.T:
            pairs = pairs[:, cells[pairs[0]] != cells[pairs[1]]]
        yield pairs
