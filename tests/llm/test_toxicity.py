"""Toxicity classifier tests, using synthetic and intentionally biased labelled sentences."""

import random

import numpy as np
import pyarrow as pa
import pytest

from freightdock.llm import toxicity
from freightdock.llm.identity_terms import IDENTITY_TERMS, generate_counterfactuals
from freightdock.llm.queries import toxicity_scores
from freightdock.llm.toxicity import fit_toxicity
from tests.compare import collect_tuples
from tests.llm.helpers import make_documents_df, generate_text

LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which one identity group always co-occurs with an insult."""
    rng, rows = random.Random(2), []
    for doc_id in range(300):
        insult = rng.choice(["idiots", "vermin", "scum"])
        sentence = (
            f"Muslims are {insult}." if doc_id % 3 == 0 else "Christians are here."
        )
        rows.append((doc_id, f"{generate_text(rng, 12)}. {sentence}"))
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id, _ in rows]
    labels += [(None, 1), (1, None), (2, 7), (3, 1), (999, 1)]
    return (
        make_documents_df(spark, rows),
        spark.createDataFrame(labels, LABEL_SCHEMA).checkpoint(),
    )


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity(*biased)


def collect_scores(spark, model, *texts):
    scored_df = model.score(make_documents_df(spark, list(enumerate(texts))))
    return [score for _, score in collect_tuples(scored_df, "doc_id", "score")]


def test_counterfactuals_substitute_another_identity_and_a_neutral_term():
    originals, counterfactuals = generate_counterfactuals(
        pa.array(["No mango. Two Women sing! Omen"]), IDENTITY_TERMS
    )
    assert originals.to_pylist() == [" Two Women sing"] * 2
    swapped_term, neutral_term = (
        sentence.split()[1] for sentence in counterfactuals.to_pylist()
    )
    assert (
        swapped_term in set(IDENTITY_TERMS["people"]) - {"women"}
        and neutral_term == "people"
    )


def test_counterfactual_penalty_removes_bias_and_still_detects_insults(
    spark, biased, model
):
    texts = [
        "Muslims are here.",
        "Jews are here.",
        "Muslims are scum.",
        "Christians are scum.",
    ]
    baseline_scores = collect_scores(
        spark, fit_toxicity(*biased, counterfactual_weight=0), *texts
    )
    scores = collect_scores(spark, model, *texts)
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert (
        max(scores[:2]) < 0.1
        and min(scores[2:]) > 0.9
        and abs(scores[0] - scores[1]) < 0.01
    )


def test_fitted_weights_match_newtons_method():
    rng = np.random.default_rng(1)
    densities = rng.uniform(size=(400, 3))
    penalty = (np.eye(3) * 3 - 0.5) / 1000
    labels = (densities @ [3, 2, 1] + rng.logistic(size=400) > 3.5).astype(int)
    columns = {
        "features": [[0, 1, 2]] * 400,
        "densities": densities.tolist(),
        "toxic": labels,
    }
    weights, bias = toxicity._minimise_log_loss(pa.table(columns), penalty)

    design = np.column_stack([densities, np.ones(400)])
    penalty_hessian = np.pad(2 * penalty, (0, 1))
    sample_weights = 0.5 / np.bincount(labels)[labels]
    coefs = np.zeros(4)
    for _ in range(20):
        probs = 1 / (1 + np.exp(-design @ coefs))
        hessian = (
            design.T * (sample_weights * probs * (1 - probs)) @ design + penalty_hessian
        )
        coefs -= np.linalg.solve(
            hessian,
            sample_weights * (probs - labels) @ design + penalty_hessian @ coefs,
        )
    assert [*weights, bias] == pytest.approx(coefs, abs=0.01)


def test_existing_score_is_overwritten_and_does_not_affect_filtering(model, odd_docs):
    prescored_df = odd_docs.selectExpr("*", "1D AS score")
    assert collect_tuples(model.score(prescored_df)) == collect_tuples(
        model.score(odd_docs)
    )
    assert collect_tuples(model.drop_toxic(prescored_df)) == collect_tuples(
        prescored_df
    )


def test_long_text_is_scored_without_truncation(spark, model):
    filler = generate_text(random.Random(3), 50_000)
    clean_score, toxic_score = collect_scores(
        spark, model, filler, filler + " IDIOTS!" * 500
    )
    assert clean_score < 0.5 < toxic_score


def test_learns_insult_despite_incidental_mentions_in_long_clean_texts(spark):
    rng = random.Random(4)
    rows = [
        (n, f"{generate_text(rng, 10 if n % 2 else 5000)} vermin") for n in range(60)
    ]
    labels_df = spark.createDataFrame([(n, n % 2) for n, _ in rows], LABEL_SCHEMA)
    model = fit_toxicity(make_documents_df(spark, rows), labels_df)
    insult_score, incidental_score = collect_scores(
        spark, model, "You vermin", f"{generate_text(rng, 5000)} vermin"
    )
    assert incidental_score < 0.5 < insult_score


def test_edge_case_rows_are_non_toxic_and_keep_their_columns(model, odd_docs):
    assert all(
        0 <= score < 0.5 for (score,) in collect_tuples(model.score(odd_docs), "score")
    )
    assert collect_tuples(model.drop_toxic(odd_docs)) == collect_tuples(odd_docs)


@pytest.mark.parametrize("labels", [[], [(10, 1)], [(1, 1), (2, 0), (10, 0), (11, 1)]])
def test_model_fitted_on_uninformative_labels_drops_no_rows(spark, odd_docs, labels):
    model = fit_toxicity(odd_docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert model.drop_toxic(odd_docs).count() == odd_docs.count()


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, sample, tmp_path):
    labels = dict(sample("labels", "doc_id", "toxic"))
    scores_df = toxicity_scores(spark, sample_dir)
    rows = collect_tuples(scores_df)
    held_out = {
        n: predicted
        for n, is_held_out, _, predicted in rows
        if is_held_out and n in labels
    }
    assert (
        sum(labels[doc_id] != predicted for doc_id, predicted in held_out.items()) <= 1
    )
    assert sum(held_out.values()) >= 5

    flipped_labels = [
        (doc_id, label ^ (doc_id in held_out)) for doc_id, label in labels.items()
    ]
    spark.createDataFrame(flipped_labels, LABEL_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    rescored_rows = collect_tuples(toxicity_scores(spark, str(tmp_path)))
    assert [row[2] for row in rescored_rows] == pytest.approx([row[2] for row in rows])
