"""Tests for the Bloom filter that prunes unmatched rows before a join."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from freightdock.catalog import named_queries
from freightdock.operators.sieve import BloomFilter
from freightdock.sources import layout
from tests.compare import collect_tuples
from tests.observed import measure_shuffles
from tests.test_against_plain_python import assert_matches_reference


@pytest.mark.parametrize("words, most", [(1 << 21, 2010), (1000, 2500), (1, 20_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, words, most):
    df, key = spark.range(20_000), F.col("id")
    bloom_filter = BloomFilter.of(df.selectExpr("int(id - id % 10)"), words)
    candidates = bloom_filter.candidates(df, key)
    unmatched = bloom_filter.others(df, key)
    assert bloom_filter.table.count() <= words
    assert (
        candidates.filter("id % 10 = 0").count() == 2000 and candidates.count() <= most
    )
    assert collect_tuples(candidates.union(unmatched)) == collect_tuples(df)
    assert not measure_shuffles(candidates) and not measure_shuffles(unmatched)


def test_bloom_filter_handles_null_keys_duplicates_and_column_name_collisions(spark):
    values = [(None, 1, 2), ("", 3, 4), ("Э", 5, 6), ("Э", 5, 6), ("other", 7, 8)]
    df = spark.createDataFrame(values, "word string, bits int, `_____word` int")
    bloom_filter = BloomFilter.of(
        spark.createDataFrame([(None,), ("",), ("Э",)], "`a.b` string")
    )
    candidates = bloom_filter.candidates(df, F.col("word"))
    assert candidates.columns == df.columns and collect_tuples(candidates, "bits") == [
        (1,),
        (3,),
        (5,),
        (5,),
    ]
    assert collect_tuples(bloom_filter.others(df, F.col("word"))) == values[-1:]


def test_empty_bloom_filter_matches_no_rows(spark):
    df = spark.range(5)
    bloom_filter = BloomFilter.of(spark.range(0))
    assert bloom_filter.candidates(df, F.col("id")).isEmpty()
    assert bloom_filter.others(df, F.col("id")).count() == 5


@pytest.mark.parametrize("name", ["import_inbox", "undo_imports"])
def test_bloom_filtering_stored_tables_preserves_results(
    spark, messy_dir, monkeypatch, name
):
    for limit in ("MAX_LOOKUP_VALUES", "MIN_SIEVED_BYTES", "MIN_BYTES_PER_SIEVE_ROW"):
        monkeypatch.setattr(layout, limit, 0)
    with patch.object(BloomFilter, "of", wraps=BloomFilter.of) as build_spy:
        assert_matches_reference(
            named_queries()[name](spark, messy_dir), messy_dir, name
        )
    assert build_spy.called
