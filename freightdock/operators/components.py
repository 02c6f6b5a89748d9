"""Connected components of a graph with integer node ids.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The iteration count is logarithmic in the length of the
longest path. Before each iteration, edges are also contracted locally within each partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightdock.operators.skew import skew_join
from freightdock.runtime import materialise, ship_library

# Approximate limit on the edges a task contracts at once, which bounds its memory usage.
EDGES_PER_CONTRACTION = 2_000_000


def build_edges_by_tag(tags: DataFrame) -> DataFrame:
    """Build edges connecting all nodes that share a tag, given ``node`` and ``tag`` columns.

    Each node connects to its tag's minimum node, so a tag produces no more edges than it has nodes.
    """
    hubs = tags.groupBy("tag").agg(
        F.min("node").alias("hub"), F.max("node").alias("last")
    )
    return skew_join(tags, hubs.filter("hub < last"), ["tag"], "inner").select(
        "node", "hub"
    )


def connected_components(
    edges: DataFrame, edges_per_contraction: int = EDGES_PER_CONTRACTION
) -> DataFrame:
    """Map each connected ``node`` to ``root``, the minimum node of its component.

    ``edges`` has two integer columns. Roots and isolated nodes are omitted from the result.
    """
    edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("bigint(greatest(a, b)) AS node", "bigint(least(a, b)) AS root")
        .distinct()
    )
    while True:
        edges = materialise(_contract_within_partitions(edges, edges_per_contraction))
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def union_components(
    root: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each ``left`` and ``right`` index pair using in-memory union-find.

    Both ``root`` and the result map each index to the minimum index in its component.
    """
    root = root.copy()
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined = skew_join(edges, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    joined = skew_join(edges, min_neighbours, ["node"], "inner")
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    degrees = by_node.agg(
        F.count("*").alias("degree"), F.min("neighbour").alias("least")
    )
    return degrees.filter("least < node AND degree > 1").isEmpty()


def _contract_within_partitions(
    edges: DataFrame, edges_per_contraction: int
) -> DataFrame:
    """Replace each partition's edges with star graphs that preserve connectivity."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, edge_count = [], 0
        for batch in batches:
            buffer.append(batch)
            edge_count += batch.num_rows
            if edge_count >= edges_per_contraction:
                yield _contract_to_stars(buffer)
                buffer, edge_count = [], 0
        if buffer:
            yield _contract_to_stars(buffer)

    ship_library(edges.sparkSession)
    return edges.mapInArrow(contract_partition, "node bigint, root bigint")


def _contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [batch[side].to_numpy() for side in (0, 1) for batch in batches]
    )
    nodes, indexes = np.unique(endpoints, return_inverse=True)
    roots = nodes[union_components(np.arange(len(nodes)), *np.split(indexes, 2))]
    return pa.record_batch(
        {"node": nodes[roots != nodes], "root": roots[roots != nodes]}
    )
