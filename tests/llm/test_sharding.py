import math
import zlib
from collections import Counter
from functools import partial, reduce

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from freightdock.llm.queries import sharded_documents
from freightdock.llm.sharding import (
    assign_shards,
    equal_weights,
    shard_for_key,
    write_shards,
)
from freightdock.runtime import sql_settings
from tests.compare import collect_tuples


def assert_contiguous_positions(positions):
    sizes = Counter(shard for shard, _ in positions)
    assert sorted(positions) == [
        (shard, i) for shard in sorted(sizes) for i in range(sizes[shard])
    ]


def test_shard_sizes_match_weights_and_resharding_moves_minimal_keys(spark):
    weights = {0: 1, 1: 2, 5: 5}
    layouts = [weights, {**weights, 9: 2}, {0: 1, 5: 5}]
    shard_cols = (
        shard_for_key("id", layout).alias(f"s{i}") for i, layout in enumerate(layouts)
    )
    rows = collect_tuples(spark.range(40_000).select(*shard_cols))
    for layout, assignments in zip(layouts, zip(*rows)):
        expected = {
            shard: 40_000 * weight / sum(layout.values())
            for shard, weight in layout.items()
        }
        assert Counter(assignments) == pytest.approx(expected, rel=0.05)
    assert all(
        after_add in (before, 9) and (after_remove == before or before == 1)
        for before, after_add, after_remove in rows
    )


def test_shards_and_slots_match_reference_implementation(spark):
    def hash_to_uniform(*values):
        digest = reduce(lambda seed, value: xxh64_intdigest(value, seed), values, 42)
        return ((digest >> 12) + 0.5) / 2**52

    def compute_rendezvous_score(key, shard):
        return weights[shard] / -math.log(
            hash_to_uniform(b"shard", b"%d" % key, shard.to_bytes(4, "little"))
        )

    weights = {0: 1, 3: 2.5, 4: 1}
    shard_sizes = Counter()
    expected = []
    for key in sorted(
        range(500), key=lambda key: hash_to_uniform(b"slot", key.to_bytes(8, "little"))
    ):
        shard = max(weights, key=partial(compute_rendezvous_score, key))
        expected.append((key, shard, shard_sizes[shard]))
        shard_sizes[shard] += 1
    assert collect_tuples(
        assign_shards(spark.range(500).toDF("doc_id"), weights)
    ) == sorted(expected)


def test_hot_key_maps_to_one_shard_without_task_skew(spark):
    skewed_df = spark.range(6000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 0, id) AS site"
    )
    with sql_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        sharded_df = assign_shards(skewed_df, equal_weights(4), key="site")
        actual = collect_tuples(sharded_df.withColumn("task", F.spark_partition_id()))
    assert len({shard for _, site, shard, _, _ in actual if site == 0}) == 1
    assert max(Counter(row[-1] for row in actual).values()) < 1500
    with sql_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        rerun_df = assign_shards(skewed_df.repartition(5), equal_weights(4), key="site")
        assert collect_tuples(rerun_df) == [row[:-1] for row in actual]


def test_write_preserves_edge_case_rows_with_contiguous_slots(odd_docs, tmp_path):
    sharded_df = assign_shards(
        odd_docs.withColumn("shard", F.lit("old")), equal_weights(3)
    )
    written_df = write_shards(sharded_df, f"{tmp_path}/shards")
    assert collect_tuples(written_df.drop("shard", "slot")) == collect_tuples(odd_docs)
    assert_contiguous_positions(collect_tuples(written_df, "shard", "slot"))
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: float("nan")}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        shard_for_key("id", weights)


def test_sharded_documents_metadata_matches_sample(spark, sample_dir, sample):
    actual = collect_tuples(sharded_documents(spark, sample_dir))
    texts = sorted(
        (n, text.encode()) for n, text in sample("documents", "doc_id", "text")
    )
    assert [row[:3] for row in actual] == [
        (n, len(text) + 1, zlib.crc32(text)) for n, text in texts
    ]
    assert_contiguous_positions([row[4:6] for row in actual])
    assert all(after_add in (shard, 8) for *_, shard, _, after_add in actual)
