"""Test spelling variant detection on synthetic vocabularies.

The alphabets are small so that most words have a neighbour within one edit.
"""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from freightdock.llm import spelling
from freightdock.llm.automata import END_OF_WORD, Acceptor, one_edit_pairs
from freightdock.llm.spelling import (
    count_words,
    lower_ascii,
    find_spelling_variants,
    extract_words,
)
from freightdock.llm.tasks import sizes_to_offsets
from tests.compare import assert_same_rows, collect_tuples
from tests.llm import plain
from tests.llm.helpers import with_clashing_columns

WORD_SETS = st.sets(st.text("abc", max_size=5), min_size=1, max_size=40)


def make_acceptor(words):
    paths = sorted([*map(ord, word), END_OF_WORD] for word in words)
    offsets = sizes_to_offsets(np.array([len(path) for path in paths]))
    acceptor = Acceptor.build(np.zeros(len(paths), int), np.concatenate(paths), offsets)
    return acceptor, ["".join(map(chr, path[:-1])) for path in paths]


def make_vocabulary_df(spark, rows):
    return with_clashing_columns(spark.createDataFrame(rows, "word string, n bigint"))


@settings(deadline=None, database=None, derandomize=True)
@given(WORD_SETS)
def test_acceptor_has_one_state_per_distinct_suffix_set(words):
    prefixes = {word[:i] for word in words for i in range(len(word) + 1)}
    suffix_sets = {
        frozenset(
            word.removeprefix(prefix) for word in words if word.startswith(prefix)
        )
        for prefix in prefixes
    }
    assert len(make_acceptor(words)[0].first_arc) - 1 == len(suffix_sets) + 1


@settings(deadline=None, database=None, derandomize=True)
@given(WORD_SETS)
def test_one_edit_pairs_returns_each_pair_once(words):
    acceptor, words_by_rank = make_acceptor(words)
    pairs = np.hstack([ranks for _, ranks in one_edit_pairs(acceptor)]).T
    actual = [tuple(sorted(words_by_rank[rank] for rank in pair)) for pair in pairs]
    assert sorted(actual) == plain.find_neighbours_pairwise(sorted(words))


@pytest.mark.parametrize(
    "partition_words", [20_000, 12], ids=["halves", "halved again"]
)
def test_variants_match_brute_force(spark, partition_words):
    rng = random.Random(1)
    words = {"".join(rng.choices("aé🦔", k=rng.randint(0, 7))) for _ in range(900)}
    words |= {f"one long beginning {word}" for word in sorted(words)[::2]}
    counts = {
        word: int(10 ** rng.choice([0, 0, 1, 2, 3, 4, 5])) for word in sorted(words)
    }
    variants_df = find_spelling_variants(
        make_vocabulary_df(spark, counts.items()), partition_words=partition_words
    )
    assert_same_rows(
        variants_df, plain.variants(counts, plain.find_neighbours_pairwise(counts))
    )


def test_long_common_prefix_does_not_skew_partitions(spark):
    words = spark.range(3000).selectExpr(
        "'internationalisation' || id AS word", "1L AS n"
    )
    partition_sizes = spelling._partition_words(words, 150).groupBy("partition").count()
    assert partition_sizes.agg(F.max("count")).first()[0] <= 150


def test_long_variant_chain_resolves_to_root(spark):
    chain = [("a" * length, 2**length) for length in range(1, 40)]
    variants_df = find_spelling_variants(make_vocabulary_df(spark, chain), ratio=2)
    assert set(collect_tuples(variants_df, "root")) == {("a" * 39,)}


def test_handles_edge_case_rows_and_ties(spark):
    long_word = "xy" * 3000
    rows = [(None, 5), ("lost", None), ("lost", 0), ("cat", 1), ("cat", 1), ("cot", 20)]
    rows += [("bat", 20), (long_word, 1), (long_word[1:], 10)]
    assert collect_tuples(find_spelling_variants(make_vocabulary_df(spark, rows))) == [
        ("bat", None, "bat", 20, 1, None),
        ("cat", "bat", "bat", 2, 2, 20),
        ("cot", None, "cot", 20, 1, None),
        (long_word, long_word[1:], long_word[1:], 1, 1, 10),
        (long_word[1:], None, long_word[1:], 10, 1, None),
    ]
    assert find_spelling_variants(make_vocabulary_df(spark, [])).isEmpty()


def test_very_long_words_are_compared_within_bounded_windows(spark):
    long_word = "".join(random.Random(2).choices("ab", k=20_000))
    words = [
        long_word,
        long_word[1:],
        long_word + "a",
        long_word[:9999] + "c" + long_word[10_000:],
        "z" * 1_000_000,
    ]
    counts = {word: 10**i for i, word in enumerate(words)}
    vocabulary = spark.createDataFrame(
        counts.items(), "word string, n bigint"
    ).coalesce(1)
    expected = plain.variants(counts, plain.find_neighbours_pairwise(counts))
    assert_same_rows(find_spelling_variants(vocabulary), expected)
    windows = (
        spelling._partition_words(vocabulary, 100)
        .groupBy("partition", "first", "end")
        .count()
    )
    assert windows.filter(
        f"count > 1 AND end - first > {spelling._MAX_WINDOW_WIDTH}"
    ).isEmpty()


def test_extracts_whole_words_and_lowercases_only_ascii(spark):
    texts = [(None,), ("",), ("ÉCOLE Éco1e-École, naïve×x école ЁЖИКИ École",)]
    raw_words = spark.createDataFrame(texts, "text string").select(
        F.explode(extract_words("text", 5))
    )
    words = raw_words.select(lower_ascii(F.col("col")).alias("word"))
    assert dict(collect_tuples(count_words(words, 5, 1))) == {
        "École": 3,
        "naïve×x": 1,
        "école": 1,
    }
    assert collect_tuples(count_words(words, 5)) == [("École", 3)]
