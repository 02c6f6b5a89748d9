"""Weighted rendezvous hashing, which minimises data movement when shards are added or removed.

Each shard gets a score from a hash of the record's key and the shard's id, and the record goes to
the highest-scoring shard. Adding a shard changes no other score, so records only move to the new one.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightdock.llm.rows import uniform

# Use many lanes (hash ranges within a shard) per shuffle partition to balance partition sizes.
_LANES_PER_PARTITION = 128
_MAX_LANES = 1 << 20


def equal_weights(num_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to ``num_shards`` - 1."""
    return dict.fromkeys(range(num_shards), 1.0)


def shard_for_key(key: Column | str, weights: Mapping[int, float]) -> Column:
    """Return the shard id for ``key``, distributing keys in proportion to the shard weights.

    Null is a valid key. Keys are hashed as strings, so widening an id column moves no records.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "at least one shard is needed, and every weight must be positive"
        )
    key_str = (F.col(key) if isinstance(key, str) else key).cast("string")
    entries = (
        f"struct({shard} AS id, {float(weights[shard])}D AS weight)"
        for shard in weights
    )

    def score_shard(shard: Column) -> Column:
        score = shard["weight"] / -F.log(uniform("shard", key_str, shard["id"]))
        return F.struct(score.alias("height"), shard["id"].alias("id"))

    return F.array_max(
        F.transform(F.expr(f"array({', '.join(entries)})"), score_shard)
    )["id"]


def assign_shards(
    df: DataFrame,
    weights: Mapping[int, float],
    key: str = "doc_id",
    id_column: str = "doc_id",
) -> DataFrame:
    """Add ``shard``, derived from ``key``, and ``slot``, a gapless 0-based index within the shard.

    Slots are ordered by a hash of ``id_column``, giving the same pseudo-random order on any
    cluster. Each shard is split into hash ranges that are numbered in parallel, so neither a low
    shard count nor a hot key causes an oversized task. Rows with the same id get adjacent slots in
    arbitrary order, and null is treated like any other value. Existing ``shard`` and ``slot``
    columns are replaced; all others are preserved regardless of size. Empty input returns no rows.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard = shard_for_key(key, weights)
    slot_hash = uniform("slot", id_column)
    num_lanes = math.ceil(
        min(_LANES_PER_PARTITION * num_partitions, _MAX_LANES) / len(weights)
    )
    bucketed = df.select(
        shard.alias("shard"),
        F.floor(slot_hash * num_lanes).alias("lane"),
        slot_hash.alias("draw"),
        F.struct("*").alias("row"),
    )
    lane_sizes = bucketed.groupBy("shard", "lane").count()
    lane_end = F.sum("count").over(Window.partitionBy("shard").orderBy("lane"))
    offsets = lane_sizes.select(
        "shard", "lane", (lane_end - F.col("count")).alias("lane_start")
    )
    lane_window = Window.partitionBy("shard", "lane").orderBy(
        "draw", F.col("row")[id_column]
    )
    slot = F.col("lane_start") + F.row_number().over(lane_window) - 1
    input_columns = [
        F.col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    ]
    # Safe to broadcast: there is one offset per lane, and the number of lanes is capped.
    with_offsets = bucketed.join(F.broadcast(offsets), ["shard", "lane"], "left")
    return with_offsets.select(*input_columns, "shard", slot.alias("slot"))


def write_shards(assigned: DataFrame, path: str) -> DataFrame:
    """Write ``assign_shards`` output to a new directory, partitioned by shard, and read it back."""
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return assigned.sparkSession.read.schema(assigned.schema).parquet(path)
