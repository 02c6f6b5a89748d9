import random
import re
from itertools import combinations_with_replacement

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from freightdock.llm.bk_trees import BKForest
from freightdock.llm.queries import simhash_duplicates
from freightdock.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    simhash_groups,
    tree_masks,
)
from tests.by_hand.groups import find_connected_components
from tests.compare import collect_tuples
from tests.llm.helpers import make_documents_df, generate_text
from tests.observed import measure_shuffles


def compute_reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def compute_reference_groups(rows):
    fingerprints = {
        doc_id: compute_reference_fingerprint(text) for doc_id, text in rows
    }
    pairs = combinations_with_replacement(fingerprints, 2)
    component_ids = find_connected_components(
        [
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
        ]
    )
    return sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    )


@pytest.mark.parametrize(
    "text",
    ["", " \n", "One", "É\xa0a\x0bB\x1cc  d", "a b c d e", "x y " * 40_000 + "z"],
    ids=lambda text: ascii(text[:9]),
)
def test_fingerprint_matches_reference_implementation(text):
    assert fingerprint(text.encode(), 4) == compute_reference_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_forest_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    nodes, queries = rng.integers(-2048, 2048, (2, 900)) << 52
    node_tree_ids = rng.integers(0, 3, 900)
    query_tree_ids = rng.integers(0, 4, 900)
    forest = BKForest.build(node_tree_ids, nodes)
    actual = np.hstack(list(forest.search(query_tree_ids, queries, radius)))
    in_radius = (
        np.bitwise_count((queries[:, None] ^ forest.fingerprints).view(np.uint64))
        <= radius
    )
    assert (
        sorted(actual.T.tolist())
        == np.argwhere(in_radius & (query_tree_ids[:, None] == forest.trees)).tolist()
    )


@pytest.mark.parametrize("corpus", [10, 10**9, 10**12])
def test_similar_fingerprints_share_a_tree_at_any_corpus_size(corpus):
    rng = random.Random(1)
    masks = tree_masks(corpus, 4)
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & differing_bits == 0 for mask in masks)


@pytest.mark.parametrize("broadcast_nodes", [10**6, 0], ids=["broadcast", "shuffled"])
def test_large_near_duplicate_group_with_split_shards_matches_brute_force(
    spark, broadcast_nodes
):
    rng = random.Random(2)
    base_text = generate_text(rng, 150)
    rows = [
        (doc_id, f"{base_text} {generate_text(rng, doc_id % 9)}")
        for doc_id in range(200)
    ]
    rows += [(doc_id, generate_text(rng, 30)) for doc_id in range(200, 500)]
    docs = make_documents_df(spark, rows)
    groups_df = simhash_groups(docs, shard_nodes=16, broadcast_nodes=broadcast_nodes)
    expected = [
        (doc_id, component_id)
        for doc_id, _, component_id in compute_reference_groups(rows)
    ]
    assert collect_tuples(groups_df, "doc_id", "component_id") == expected


def test_deduplication_keeps_one_row_per_group_for_edge_cases(odd_docs, odd_rows):
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    actual = collect_tuples(deduped_df, "doc_id", "text")
    assert len(actual) == len(set(actual))
    assert set(odd_rows) - set(actual) == {(2, ""), (3, " \t\n"), (None, None)}


def test_sample_duplicates_match_brute_force(spark, sample_dir, sample):
    expected = compute_reference_groups(sample("documents", "doc_id", "text"))
    assert collect_tuples(simhash_duplicates(spark, sample_dir)) == expected


def test_only_duplicate_candidate_texts_are_shuffled(spark):
    rng = random.Random(5)
    rows = [(doc_id, generate_text(rng, 40)) for doc_id in [None, *range(300)]]
    duplicates = [(1000 + doc_id, text) for doc_id, text in rows[1:11]] + [
        rows[0],
        rows[20],
    ]
    deduped_df = drop_near_duplicates(make_documents_df(spark, rows + duplicates))
    assert len(actual := collect_tuples(deduped_df, "doc_id", "text")) == 301 and set(
        actual
    ) == set(rows)
    assert 0 < sum(measure_shuffles(deduped_df, "text")) <= 14
