"""Test the quality classifier. The low-quality texts used here are synthetic."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from freightdock.llm.hashed_ngrams import NgramHasher
from freightdock.llm.quality import Ftrl, fit_quality_model
from freightdock.llm.queries import quality_scores, read
from tests.compare import collect_rows, collect_tuples
from tests.llm.helpers import make_documents_df, generate_text

LABEL_SCHEMA = "doc_id bigint, quality int"


def vectorise_text(text, hasher=NgramHasher()):
    _, buckets, values = hasher.vectors(pa.array([text]))
    return dict(zip(buckets.tolist(), values.tolist()))


def train_reference_ftrl(examples, alpha, beta, l1, l2):
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i):
        if abs(z[i]) <= l1:
            return 0.0
        return -(z[i] - math.copysign(l1, z[i])) / (
            (beta + math.sqrt(n[i])) / alpha + l2
        )

    for features, label in examples:
        weights = {i: compute_weight(i) for i in features}
        probability = 1 / (
            1 + math.exp(-sum(weights[i] * features[i] for i in features))
        )
        for i, value in features.items():
            gradient = (probability - label) * value
            sigma = (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / alpha
            z[i] += gradient - sigma * weights[i]
            n[i] += gradient**2
    return {i: compute_weight(i) for i in z}


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    texts = [
        generate_text(rng, 40) if n % 3 else f"{generate_text(rng, 1)} " * 40
        for n in range(150)
    ]
    labels = spark.createDataFrame(
        [(n, int(n % 3 > 0)) for n in range(150)], LABEL_SCHEMA
    )
    return make_documents_df(spark, enumerate(texts)), labels


def test_vector_encodes_word_and_shape_ngram_frequencies():
    words = ["ab", "ab", "cd,", "ab", "ё7"]
    shapes = ["Aa", "ditto", "a,", "A", "a0"]
    ngram_counts = Counter(
        [*words, *zip(words, words[1:]), *shapes, *zip(shapes, shapes[1:])]
    )
    expected = sorted(
        math.sqrt(count / ngram_counts.total()) for count in ngram_counts.values()
    )
    assert sorted(vectorise_text(" Ab ab\ncd,  AB ё7 ").values()) == pytest.approx(
        expected
    )


def test_vectors_are_independent_of_batching():
    hasher = NgramHasher(order=3)
    texts = ["one two", "", "three", " ", "Four five six seven"]
    rows, buckets, values = hasher.vectors(pa.array(["skipped", *texts])[1:])
    for row, text in enumerate(texts):
        assert dict(zip(buckets[rows == row], values[rows == row])) == vectorise_text(
            text, hasher
        )


def test_single_shard_weights_and_scores_match_reference_ftrl(labelled):
    docs, labels = labelled
    ordered_rows = docs.join(labels, "doc_id").orderBy(F.xxhash64("doc_id")).collect()
    examples = [
        (vectorise_text(row.text) | {"bias": 1.0}, row.quality) for row in ordered_rows
    ]
    weights = train_reference_ftrl(examples * 2, **vars(Ftrl()))
    model = fit_quality_model(docs, labels, epochs=2)
    assert model.bias == pytest.approx(weights["bias"])
    assert 0 < np.count_nonzero(model.weights) == sum(map(bool, weights.values())) - 1

    scores = dict(collect_tuples(model.score(docs), "doc_id", "score"))
    for row, (features, _) in zip(ordered_rows, examples):
        logit = sum(weights[i] * value for i, value in features.items())
        assert scores[row.doc_id] == pytest.approx(1 / (1 + math.exp(-logit)))


def test_parallel_training_is_independent_of_input_partitioning(labelled):
    docs, labels = labelled
    model_a, model_b = (
        fit_quality_model(docs.repartition(n), labels, lane_examples=40) for n in (1, 7)
    )
    assert model_a.weights == pytest.approx(model_b.weights)
    assert collect_tuples(model_a.keep_good(docs), "doc_id") == [
        (n,) for n in range(150) if n % 3
    ]


def test_handles_edge_case_rows_and_labels(spark, labelled, odd_docs, odd_rows):
    docs, labels = labelled
    invalid_labels = spark.createDataFrame(
        [(None, 0), (1, None), (2, 7), (3, 1), (10**9, 0)], LABEL_SCHEMA
    )
    model = fit_quality_model(docs.union(docs), labels.union(invalid_labels))
    assert model.weights == pytest.approx(fit_quality_model(docs, labels).weights)

    scored_df = model.score(odd_docs.withColumn("score", F.lit("old")))
    assert scored_df.columns == [*odd_docs.columns, "score"]
    scores = collect_tuples(scored_df, "text", "score")
    assert len(scores) == len(odd_rows) and len(set(scores)) == len(dict(scores))
    assert all(0 < score < 1 for _, score in scores)
    assert (
        dict(scores)[None]
        == dict(scores)[""]
        == pytest.approx(1 / (1 + math.exp(-model.bias)))
    )


def test_scores_are_one_half_without_training_examples(spark, odd_docs):
    model = fit_quality_model(odd_docs, spark.createDataFrame([], LABEL_SCHEMA))
    assert set(collect_tuples(model.score(odd_docs), "score")) == {(0.5,)}
    assert model.score(odd_docs.limit(0)).isEmpty()


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, sample, tmp_path):
    labels = dict(sample("labels", "doc_id", "quality"))
    scored_df = quality_scores(spark, sample_dir)
    held_out = [
        row
        for row in collect_rows(scored_df)
        if row["held_out"] and row["doc_id"] in labels
    ]
    for label in (0, 1):
        predicted = [
            row["predicted"] for row in held_out if labels[row["doc_id"]] == label
        ]
        assert predicted.count(label) >= 0.95 * len(predicted) > 0

    flip_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    flipped_labels = read(spark, sample_dir, "labels").selectExpr("doc_id", flip_expr)
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = read(spark, sample_dir, "documents").select("doc_id", "text")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_tuples(quality_scores(spark, str(tmp_path))) == collect_tuples(
        scored_df
    )
