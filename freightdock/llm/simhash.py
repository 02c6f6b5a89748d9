"""Near-duplicate document detection using SimHash fingerprints and BK-trees.

Fingerprints are deduplicated first, so exact duplicates add no search cost. A single tree over the
rest would not fit in one task and would prune poorly, since unrelated fingerprints all differ in
about 32 bits. Instead, one tree is built per bit mask and masked value. The masks are chosen so
that any two fingerprints within the radius match on at least one, which makes the search exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from freightdock.llm.bk_trees import BKForest
from freightdock.llm.groups import with_component, split_large_buckets
from freightdock.llm.rows import DOCUMENT_KEY_TYPE, document_key
from freightdock.llm.tasks import (
    Batches,
    deserialize_arrays,
    serialize_arrays,
    map_batches,
    map_groups,
    split_batches,
)
from freightdock.operators.components import union_components
from freightdock.operators.sieve import BloomFilter
from freightdock.operators.skew import max_row_per_key, skew_join
from freightdock.runtime import materialise

HASH_SEED = 42

# Broadcast the trees if they have at most this many nodes in total (32 bytes per node).
BROADCAST_NODES = 1 << 17

_SHINGLE_BATCH_SIZE = 1 << 15
_NODES_PER_TREE = 2048


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the unsigned SimHash of UTF-8 text: the bits set in over half its shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than
    ``shingle_words`` is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little")


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    *,
    shard_nodes: int = 8192,
    broadcast_nodes: int = BROADCAST_NODES,
) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) whose fingerprints differ in at most ``radius`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (a signed 64-bit integer),
    ``component_id`` (the smallest id in the connected component), ``kept`` and the row's ``key``.

    Null text is treated as empty, and texts with no words are matched like any others. A row with
    a null id joins its group, but is the representative only if no member has an id. Duplicate rows
    get identical results. Other columns are ignored, and empty input returns no rows. Long texts
    are not truncated and use memory proportional to their length.
    """
    if shingle_words < 1 or not 0 <= radius < 32:
        raise ValueError("shingle_words must be positive and radius between 0 and 31")
    texts = docs.select(document_key().alias("key"), F.col("text").cast("binary"))
    hash_batches = partial(_compute_fingerprints, shingle_words=shingle_words)
    members = materialise(
        map_batches(texts, hash_batches, f"key {DOCUMENT_KEY_TYPE}, node bigint")
    )
    sort_key = F.struct(F.isnull("key.doc_id").alias("nameless"), "key")
    nodes = materialise(members.groupBy("node").agg(F.min(sort_key).alias("least")))
    edges = _find_near_duplicate_edges(
        nodes.select("node"), radius, shard_nodes, broadcast_nodes
    )
    return skew_join(
        members, with_component(nodes, edges), ["node"], "inner"
    ).selectExpr(
        "key.doc_id",
        "node AS fingerprint",
        "leader.key.doc_id AS component_id",
        "key = leader.key AS kept",
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``simhash_groups``.

    A Bloom filter selects the rows that may need to be dropped, and only those are shuffled.
    """
    groups = simhash_groups(docs, shingle_words, radius)
    key_stats = groups.groupBy("key").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n")
    )
    duplicate_keys = materialise(key_stats.filter("NOT kept OR n > 1"))
    bloom_filter = BloomFilter.of(duplicate_keys.select("key.doc_id"))
    doc_id = F.col("doc_id")
    candidates = bloom_filter.candidates(docs, doc_id)
    keyed = candidates.select(document_key().alias("key"), F.struct("*").alias("row"))
    deduplicated = max_row_per_key(
        keyed, ["key"], [F.col("row").dropFields("text").cast("string")]
    )
    retained = deduplicated.join(
        duplicate_keys.filter("NOT kept"), "key", "left_anti"
    ).select("row.*")
    return bloom_filter.others(docs, doc_id).union(retained)


def tree_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return signed masks such that any two fingerprints within ``radius`` match on at least one.

    If the bits are split into ``radius + n`` blocks, at least ``n`` blocks match exactly. ``n``
    grows with the corpus size to keep the trees small.
    """
    num_matching = 1
    while (
        num_matching < 4
        and num_fingerprints
        > _NODES_PER_TREE << 64 * num_matching // (radius + num_matching)
    ):
        num_matching += 1
    num_blocks = radius + num_matching
    blocks = [
        sum(1 << bit for bit in range(start, 64, num_blocks))
        for start in range(num_blocks)
    ]
    return _to_signed_int64(map(sum, combinations(blocks, num_matching))).tolist()


def _find_near_duplicate_edges(
    nodes: DataFrame, radius: int, shard_nodes: int, broadcast_nodes: int
) -> DataFrame:
    """Return edges that form the same connected components as all pairs within ``radius``."""
    num_nodes = nodes.count()
    masks = tree_masks(num_nodes, radius)
    tree_ids = (
        F.xxhash64(F.lit(mask), F.col("node").bitwiseAND(F.lit(mask))) for mask in masks
    )
    num_shards = max(math.ceil(2 * num_nodes * len(masks) / shard_nodes), 1)
    entries = nodes.withColumn("tree", F.explode(F.array(*tree_ids)))
    entries = entries.withColumn("shard", F.pmod("tree", num_shards))
    forests = materialise(
        map_groups(
            split_large_buckets(entries, ["shard"], "node", shard_nodes),
            ["shard", "part"],
            _build_forest_table,
            "shard bigint, part bigint, parts bigint, forest binary",
        )
    )
    # A shard's nodes probe its own trees. In a split shard, each part probes itself and later parts.
    probes = forests.selectExpr(
        "shard",
        "part AS low",
        "explode(sequence(part, parts - 1)) AS high",
        "forest AS queries",
    )
    targets = forests.selectExpr(
        "shard", "explode(sequence(0L, part)) AS low", "part AS high", "forest"
    )
    if num_nodes * len(masks) <= broadcast_nodes:
        broadcast_forests = F.broadcast(
            forests.selectExpr("shard", "part AS high", "forest")
        )
        pairs = probes.repartition("shard", "low", "high").join(
            broadcast_forests, ["shard", "high"]
        )
    else:
        pairs = probes.join(targets.hint("merge"), ["shard", "low", "high"])
    return map_batches(
        pairs, partial(_probe_forests, radius=radius), "node bigint, root bigint"
    )


def _to_signed_int64(values: Iterable[int]) -> np.ndarray:
    return np.fromiter(values, np.uint64).view(np.int64)


def _compute_fingerprints(batches: Batches, shingle_words: int) -> Batches:
    for batch in split_batches(batches):
        values = (
            fingerprint(text or b"", shingle_words)
            for text in batch["text"].to_pylist()
        )
        yield pa.record_batch({"key": batch["key"], "node": _to_signed_int64(values)})


def _build_forest_table(entries: pa.Table) -> pa.Table:
    forest = BKForest.build(entries["tree"].to_numpy(), entries["node"].to_numpy())
    shard_info = entries.select(["shard", "part", "parts"]).slice(0, 1)
    return shard_info.append_column(
        "forest", pa.array([serialize_arrays(**forest._asdict())])
    )


def _probe_forests(batches: Batches, radius: int) -> Batches:
    """Search each forest and reduce the potentially large set of matches to one edge per node."""
    for batch in batches:
        for query_blob, forest_blob in zip(batch["queries"], batch["forest"]):
            queries = BKForest(**deserialize_arrays(query_blob))
            forest = BKForest(**deserialize_arrays(forest_blob))
            nodes = np.concatenate([queries.fingerprints, forest.fingerprints])
            root = np.arange(len(nodes))
            for left, right in forest.search(
                queries.trees, queries.fingerprints, radius
            ):
                root = union_components(root, left, right + len(queries.fingerprints))
            is_non_root = nodes != nodes[root]
            yield pa.record_batch(
                {"node": nodes[is_non_root], "root": nodes[root[is_non_root]]}
            )
