import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from freightdock.functions.keys import NaturalKey
from freightdock.operators.components import connected_components
from freightdock.operators.ids import assign_ids
from freightdock.operators.matching import new_rows, with_children
from freightdock.operators.ordering import with_group_sequence, page, with_position
from freightdock.operators.skew import (
    max_row_per_key,
    join_small_aggregate,
    skew_join,
    with_group_totals,
)
from freightdock.operators.versions import latest_version
from freightdock.runtime import sql_settings
from tests.by_hand.groups import find_connected_components
from tests.compare import collect_tuples

# Makes a few thousand rows behave like a large table: many partitions and no broadcasts.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with sql_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where key 0 has half of the rows and a fifth of the values are null."""
    return spark.range(0, 6000, 1, 6).selectExpr(
        "id",
        "if(id % 2 = 0, 0, id % 301) AS key",
        "if(id % 5 = 0, NULL, xxhash64(id) % 1000) AS value",
        "sha2(string(id), 256) AS ballast",
    )


def test_max_row_per_key_ranks_nulls_lowest(skewed):
    desc_window = Window.partitionBy("key").orderBy(
        F.desc_nulls_last("value"), F.desc("id")
    )
    expected = skewed.withColumn("n", F.row_number().over(desc_window)).filter("n = 1")
    actual = max_row_per_key(skewed, ["key"], ["value", "id"])
    assert collect_tuples(actual, *skewed.columns) == collect_tuples(
        expected, *skewed.columns
    )


def test_group_totals_match_window_aggregates_without_partition_skew(skewed):
    key_window = Window.partitionBy("key")
    expected = skewed.select(
        "id", F.min("value").over(key_window), F.count("*").over(key_window)
    )
    actual = with_group_totals(
        skewed, ["key"], "id", low=(F.min, "value"), n=(F.sum, F.lit(1))
    )
    assert collect_tuples(actual, "id", "low", "n") == collect_tuples(expected)
    partition_sizes = Counter(
        pid for pid, _ in collect_tuples(actual.select(F.spark_partition_id(), "n"))
    )
    assert max(partition_sizes.values()) < 6000 / 4


@pytest.mark.parametrize(
    "join",
    [
        lambda df: skew_join(df, df.groupBy("key").count(), ["key"], "left"),
        lambda df: latest_version(
            df.withColumn("version", F.col("key") + 1), ["key"], ["version"]
        ),
        lambda df: with_children(df.select("key").distinct(), df, "children"),
    ],
    ids=["skew_join", "latest_version", "with_children"],
)
def test_aqe_splits_skewed_partition(skewed, join, capsys):
    joined = join(skewed)
    assert len(joined.collect()) == 6000
    joined.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("few_rows, broadcast", [(301, True), (300, False)])
def test_aggregate_is_broadcast_only_within_row_threshold(
    skewed, monkeypatch, capsys, few_rows, broadcast
):
    monkeypatch.setattr("freightdock.operators.skew.FEW_ROWS", few_rows)
    totals = skewed.groupBy("key").count()
    joined = join_small_aggregate(skewed, totals, ["key"], "left")
    assert collect_tuples(joined) == collect_tuples(skewed.join(totals, "key"))
    joined.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast


def test_with_group_sequence_matches_ordered_window(skewed):
    ordered_window = Window.partitionBy("key").orderBy("ballast")
    expected = skewed.select(
        "id",
        F.row_number().over(ordered_window),
        F.count("*").over(Window.partitionBy("key")),
        F.lag("value").over(ordered_window),
        F.lead("value").over(ordered_window),
        F.max("value").over(ordered_window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    value_cols = ["value"]
    actual = with_group_sequence(
        skewed,
        ["key"],
        ["ballast"],
        previous=value_cols,
        following=value_cols,
        max_before=value_cols,
    )
    assert collect_tuples(actual.drop("key", "value", "ballast")) == collect_tuples(
        expected
    )


def test_positions_follow_sort_order_across_partitions(skewed):
    order = [F.desc_nulls_last("value"), "id"]
    expected = [
        (position, row.id)
        for position, row in enumerate(skewed.orderBy(*order).collect())
    ]
    assert (
        collect_tuples(with_position(skewed, order, "position"), "position", "id")
        == expected
    )


@pytest.mark.parametrize(
    "start, size",
    [(0, 10), (1234, 1), (4790, 20), (2995, 700), (5990, 80), (6000, 5), (7, 0)],
)
def test_page_returns_slice_of_sorted_rows(skewed, start, size):
    order = [F.desc_nulls_last("value"), "id"]
    expected = [
        (position, row.id)
        for position, row in enumerate(skewed.orderBy(*order).collect())
    ]
    actual = page(skewed, -F.col("value"), ["id"], start, size)
    assert collect_tuples(actual, "position", "id") == expected[start : start + size]


def test_assigned_ids_are_unique_above_offset_and_independent_of_partitioning(
    spark, skewed
):
    baseline = collect_tuples(assign_ids(skewed, "row_id", ["id"], 40), "id", "row_id")
    with sql_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned = assign_ids(skewed.repartition(5), "row_id", ["id"], 40)
        assert collect_tuples(repartitioned, "id", "row_id") == baseline
    ids = [row_id for _, row_id in baseline]
    assert len(set(ids)) == 6000 and min(ids) > 40
    assert min(
        collect_tuples(assign_ids(skewed, "row_id", ["id"], 10**6), "row_id")
    ) > (10**6,)


def test_latest_version_requires_max_of_every_version_column(spark):
    df = spark.createDataFrame(
        [
            ("a", 1, 2),
            ("a", 2, 1),
            ("b", 1, 1),
            ("b", 1, None),
            ("c", None, None),
            (None, 1, 1),
        ],
        "number string, major int, minor int",
    )
    latest = latest_version(df, ["number"], ["major", "minor"])
    assert collect_tuples(latest) == [("b", 1, 1), ("c", None, None)]


@pytest.mark.parametrize(
    "ignore_case, new", [(False, [" ", " a", "A"]), (True, [" ", " a"])]
)
def test_keys_ignore_trailing_spaces_and_blank_keys_match_nothing(
    spark, ignore_case, new
):
    key = NaturalKey(("number",), ignore_case)
    target = spark.createDataFrame([("a  ",), (" ",)], "number string")
    source = spark.createDataFrame([("a",), ("A",), (" a",), (" ",)], "number string")
    assert collect_tuples(new_rows(key.attach(source), target, key), "number") == [
        (number,) for number in new
    ]


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(3)
    chain = rng.sample(range(-500, 1500), 2000)
    edges = [
        *zip(chain, chain[1:]),
        *((9000, leaf) for leaf in range(8000, 9500)),
        *((rng.randrange(2000, 4000), rng.randrange(2000, 4000)) for _ in range(900)),
    ]
    actual = connected_components(
        spark.createDataFrame([*edges, (None, 5)], "a int, b int")
    )
    expected = sorted(
        pair for pair in find_connected_components(edges).items() if pair[0] != pair[1]
    )
    assert collect_tuples(actual) == expected
