import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from freightdock.llm.embedding_dedup import CollisionSearch, group_similar_embeddings
from freightdock.llm.queries import embedding_duplicates
from freightdock.llm.vectors import to_list_array
from tests.by_hand.groups import find_connected_components
from tests.compare import collect_tuples
from tests.llm.helpers import with_clashing_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def normalise_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def deduplicate_by_brute_force(matrix, labels):
    matrix = normalise_rows(matrix)
    adjacency = np.vstack(
        [chunk @ matrix.T >= 0.98 for chunk in np.array_split(matrix, 20)]
    )
    adjacency &= labels[:, None] == labels
    component_ids = find_connected_components(np.argwhere(adjacency).tolist())
    return [
        (i, adjacency[i].sum() - 1, component_ids[i], component_ids[i] == i)
        for i in range(len(matrix))
    ]


def make_anisotropic_vectors(size):
    """Generate unit vectors with a mean cosine similarity near 0.75, typical of real embeddings."""
    return normalise_rows(
        np.random.default_rng(size).normal(size=(size, 64)) + math.sqrt(3)
    )


def test_candidate_search_meets_recall_at_threshold_with_few_false_positives():
    rng = np.random.default_rng(1)
    search = CollisionSearch(0.98, recall=0.99)
    vectors = normalise_rows(rng.normal(size=(2000, 256)))
    orthogonal = rng.normal(size=(2000, 256))
    orthogonal = normalise_rows(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    neighbours = 0.98 * vectors + math.sqrt(1 - 0.98**2) * orthogonal
    query_idx, candidate_idx = search.candidates(
        search.marks(vectors), search.marks(neighbours)
    )
    assert (query_idx == candidate_idx).sum() >= 0.99 * 2000 and (
        query_idx != candidate_idx
    ).sum() < 10


@pytest.mark.parametrize("cell_rows", [1024, 30], ids=["one cell", "cells in parts"])
def test_neighbour_counts_and_groups_match_brute_force(spark, cell_rows):
    rng = np.random.default_rng(2)
    centroids = normalise_rows(rng.normal(size=(150, 24)))
    # A third of the rows cluster around one centroid, and many pairs are close to the threshold.
    matrix = centroids[np.append(rng.integers(0, 150, 400), [0] * 200)]
    matrix = (matrix + rng.normal(size=matrix.shape) * 0.03) * rng.uniform(
        1, 9, (600, 1)
    )
    matrix = np.vstack([matrix, matrix[rng.integers(0, 600, 100)]])
    labels = rng.integers(0, 2, len(matrix))
    vectors_df = spark.createDataFrame(
        zip(range(700), matrix.tolist(), labels.tolist()), VECTOR_SCHEMA
    )
    search = CollisionSearch(recall=1 - 1e-7, cell_rows=cell_rows)
    assert collect_tuples(
        group_similar_embeddings(vectors_df.checkpoint(), search)
    ) == deduplicate_by_brute_force(matrix, labels)


def test_cost_per_vector_grows_sublinearly_for_anisotropic_vectors():
    costs = []
    for size in (32_000, 128_000):
        matrix = make_anisotropic_vectors(size)
        cells = CollisionSearch().cells(matrix, matrix.mean(axis=0), size).to_pylist()
        cell_sizes = np.array(
            list(
                Counter(
                    cell for vector_cells in cells for cell in enumerate(vector_cells)
                ).values()
            )
        )
        costs.append(np.array([cell_sizes.sum(), np.square(cell_sizes).sum()]) / size)
    assert (costs[1] < 2 * costs[0]).all() and costs[1][1] < 128_000 / 3


def test_query_matches_brute_force_on_sample_data(spark, sample_dir, sample):
    _, matrix, labels = zip(
        *sorted(sample("embeddings", "vec_id", "embedding", "label"))
    )
    expected = deduplicate_by_brute_force(np.array(matrix), np.array(labels))
    assert collect_tuples(embedding_duplicates(spark, sample_dir)) == expected


def test_query_matches_brute_force_on_anisotropic_vectors_in_multiple_cells(
    spark, tmp_path
):
    matrix = make_anisotropic_vectors(20_000)
    matrix[:900] = (
        matrix[900:1800] + np.random.default_rng(1).normal(size=(900, 64)) * 0.024
    )
    assert (
        len(CollisionSearch().cells(matrix[:1], matrix.mean(axis=0), len(matrix))[0])
        > 1
    )
    labels = np.zeros(len(matrix), np.int32)
    table = {
        "vec_id": np.arange(len(matrix)),
        "embedding": to_list_array(matrix),
        "label": labels,
    }
    pq.write_table(pa.table(table), tmp_path / "embeddings.parquet")
    assert collect_tuples(
        embedding_duplicates(spark, str(tmp_path))
    ) == deduplicate_by_brute_force(matrix, labels)


def test_invalid_rows_stay_unmatched_and_duplicates_are_grouped(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [(30, [1.0, 1.0], None), (31, [1.0, 1.0], None), (32, [1.0, 1.0, 0.0], 1)]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (None, [1.0, 1.0], 1),
        (1, [1e300, 1e300], 1),
        (2, [1.0, 1.0], 1),
        (2, [1.0, 1.0], 1),
    ]
    vectors_df = with_clashing_columns(
        spark.createDataFrame(rows, VECTOR_SCHEMA).checkpoint()
    )
    expected_duplicates = [
        (None, 0, None, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (2, 2, 1, False),
    ]
    assert (
        collect_tuples(group_similar_embeddings(vectors_df))
        == expected_duplicates + expected_singletons
    )
