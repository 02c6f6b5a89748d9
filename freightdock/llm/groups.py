"""Shared helpers for near-duplicate detection: bucket salting and connected components."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightdock.operators.components import connected_components
from freightdock.operators.skew import join_small_aggregate, skew_join


def split_large_buckets(
    rows: DataFrame, keys: Sequence[str], salt_column: str, rows_per_part: int
) -> DataFrame:
    """Split each bucket of equal ``keys`` into parts of at most roughly ``rows_per_part`` rows.

    Adds the part count ``parts`` and index ``part``. ``salt_column`` must be unique within a bucket.
    """
    part_counts = rows.groupBy(*keys).agg(
        F.ceil(F.count("*") / rows_per_part).alias("parts")
    )
    return (
        join_small_aggregate(rows, part_counts.filter("parts > 1"), keys, "left")
        .fillna({"parts": 1})
        .withColumn("part", F.pmod(F.xxhash64(F.lit("part"), salt_column), "parts"))
    )


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``root`` and ``leader`` of each node's connected component.

    Each row of ``nodes`` represents a group of exact duplicates, with a unique integer ``node`` and
    the group's smallest member as ``least``. ``edges`` has two nodes per row. The leader is the
    smallest member across all groups in the component.
    """
    with_roots = nodes.join(connected_components(edges), "node", "left")
    with_roots = with_roots.withColumn("root", F.coalesce("root", "node"))
    leaders = with_roots.groupBy("root").agg(F.min("least").alias("leader"))
    return skew_join(with_roots, leaders, ["root"], "inner")
