import math

import numpy as np
import pyarrow as pa
import pytest

from freightdock.llm.neighbours import PermutationIndex
from freightdock.llm.pivots import (
    PERMUTATION_LENGTH,
    POSTINGS,
    Pivots,
    footrule_distance,
)
from freightdock.llm.queries import nearest_neighbours
from freightdock.llm.vectors import to_list_array
from tests.compare import collect_tuples
from tests.llm.helpers import with_clashing_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(results, matrix):
    """Check result distances and return recall@10. IDs must be row indices into ``matrix``."""
    hits = 0
    for query_id, _, neighbour_id, score in results:
        distances = np.linalg.norm(matrix - matrix[query_id], axis=1)
        assert neighbour_id != query_id and score == pytest.approx(
            distances[neighbour_id], rel=1e-12
        )
        hits += neighbour_id in np.argsort(distances)[:11]
    return hits / len(results)


def make_vectors_df(spark, matrix):
    table = pa.table(
        {"vec_id": np.arange(len(matrix)), "embedding": to_list_array(matrix)}
    )
    return spark.createDataFrame(table).checkpoint()


def test_footrule_distance_sums_pivot_rank_differences():
    vectors, points = np.random.default_rng(1).normal(size=(2, 40, 5))
    orders = np.argsort(
        np.linalg.norm(vectors[:, None] - points, axis=2), axis=1
    ).tolist()
    pivots = Pivots(points)
    for query, ranks in zip(orders, pivots.ranks(vectors)):
        rank_diffs = [
            [abs(query.index(p) - i) for i, p in enumerate(order)] for order in orders
        ]
        expected = [sum(diffs[:PERMUTATION_LENGTH]) for diffs in rank_diffs]
        assert (
            footrule_distance(ranks[pivots.permutations(vectors)]).tolist() == expected
        )


@pytest.mark.parametrize("spread", [0, 0.6], ids=["similar lengths", "varied lengths"])
def test_recall_across_multiple_bundles_and_blocks(spark, spread):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(6000, 32)) * rng.lognormal(0, spread, (6000, 1))
    vectors = make_vectors_df(spark, matrix)
    index = PermutationIndex.build(vectors, bundle_rows=2000)
    actual = collect_tuples(
        index.search(vectors.filter("vec_id % 60 = 0"), block_rows=40)
    )
    assert [row[:2] for row in actual] == [
        (q, r) for q in range(0, 6000, 60) for r in range(1, 11)
    ]
    assert compute_recall(actual, matrix) >= 0.95
    assert spread or index.files.pivots[32].rerank_share < 0.3
    assert collect_tuples(index.search(vectors.filter("vec_id % 60 = 0"))) == actual


def test_scanned_fraction_decreases_with_table_size(spark):
    scan_fractions = []
    for size in (2000, 8000, 32_000):
        matrix = np.random.default_rng(size).normal(size=(size, 24))
        vectors = make_vectors_df(spark, matrix)
        index = PermutationIndex.build(vectors)
        assert (
            compute_recall(
                collect_tuples(index.search(vectors.filter("vec_id < 40"))), matrix
            )
            >= 0.9
        )
        pivots = index.files.pivots[24]
        postings = pivots.permutations(matrix)[:, :POSTINGS]
        min_ranks = [ranks[postings].min(axis=1) for ranks in pivots.ranks(matrix[:40])]
        scan_fractions.append(np.mean(np.array(min_ranks) < pivots.files_read))
    assert scan_fractions[0] > 1.3 * scan_fractions[1] > 1.3**2 * scan_fractions[2]


def test_search_only_matches_vectors_of_same_dimension(spark):
    rows = [(n, [1.0, n]) for n in range(30)] + [
        (n, [1.0, 1.0, n]) for n in range(100, 120)
    ]
    vectors = spark.createDataFrame(
        [(n, [float(v) for v in row]) for n, row in rows], VECTOR_SCHEMA
    )
    result_df = PermutationIndex.build(vectors).search(
        vectors.filter("vec_id % 100 = 0")
    )
    assert collect_tuples(result_df) == [
        (q, r, q + r, r) for q in (0, 100) for r in range(1, 11)
    ]


def test_empty_index_or_queries_return_no_rows(spark):
    vectors = spark.range(5).selectExpr("id AS vec_id", "array(1D, id) AS embedding")
    assert PermutationIndex.build(vectors).search(vectors.limit(0)).isEmpty()
    assert PermutationIndex.build(vectors.limit(0)).search(vectors).isEmpty()


def test_near_duplicate_cluster_gets_at_most_one_pivot_and_skewed_files_are_split(
    spark,
):
    matrix = np.random.default_rng(3).normal(size=(3000, 16))
    matrix[::3] = matrix[0] + matrix[::3] / 100
    vectors = make_vectors_df(spark, matrix)
    index = PermutationIndex.build(vectors, bundle_rows=300)
    assert (
        np.linalg.norm(index.files.pivots[16].points - matrix[0], axis=1) < 0.5
    ).sum() <= 1
    assert max(index.files.parts.values()) > 3
    assert (
        compute_recall(
            collect_tuples(index.search(vectors.filter("vec_id < 60"))), matrix
        )
        >= 0.95
    )


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (4, [1.0, 0.0]),
    ]
    rows += [(3, [1.0, 2.0]), (3, [1.0, 2.0]), (2, [1.0, -2.0])]
    vectors = with_clashing_columns(
        spark.createDataFrame(rows, VECTOR_SCHEMA).checkpoint()
    )
    result_df = PermutationIndex.build(vectors).search(
        vectors.filter("vec_id NOT IN (2, 3, 4)")
    )
    assert collect_tuples(result_df) == [(1, 1, 4, 0.0), (1, 2, 2, 2.0), (1, 3, 3, 2.0)]


def test_duplicate_vectors_are_ranked_by_ascending_id(spark):
    vectors = spark.range(900).selectExpr("id AS vec_id", "array(1D, 2D) AS embedding")
    result_df = PermutationIndex.build(vectors, 3, bundle_rows=300).search(
        vectors.filter("vec_id = 1")
    )
    assert collect_tuples(result_df, "rank", "vec_id") == [(1, 0), (2, 2), (3, 3)]


def test_recall_on_sample_data(spark, sample_dir, sample):
    matrix = np.array(
        [vector for _, vector in sorted(sample("embeddings", "vec_id", "embedding"))]
    )
    actual = collect_tuples(nearest_neighbours(spark, sample_dir))
    assert len(actual) == len(matrix) // 10 and compute_recall(actual, matrix) >= 0.9
