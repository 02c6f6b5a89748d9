"""Test domain mixing on synthetic documents from three domains with disjoint vocabularies."""

import random
from collections import Counter

import numpy as np
import pytest

from freightdock.llm.domains import fit_domain_model
from freightdock.llm.mixing import fit_mix
from freightdock.llm.queries import mixing_rates
from tests.compare import collect_rows, collect_tuples
from tests.llm.helpers import make_documents_df
from tests.observed import measure_shuffles

WORDS_BY_DOMAIN = {
    "code": "def return import class lambda yield".split(),
    "law": "court party shall clause statute witness".split(),
    "web": "click share video today online free".split(),
}


def text(rng, **words):
    return " ".join(
        word
        for domain in words
        for word in rng.choices(WORDS_BY_DOMAIN[domain], k=words[domain])
    )


def count_tokens_by_domain(rates, weight_fn):
    return sum(
        np.array(row["posteriors"]) * row["n_tokens"] * weight_fn(row) for row in rates
    )


@pytest.fixture(scope="module")
def model(spark, vocabulary):
    rng = random.Random(1)
    rows = [
        (text(rng, **{domain: 50}), domain)
        for domain in WORDS_BY_DOMAIN
        for _ in range(20)
    ]
    rows += [(None, "law"), ("unlabelled", None)]
    return fit_domain_model(
        spark.createDataFrame(rows, "text string, domain string"), vocabulary
    )


@pytest.fixture(scope="module")
def docs(spark):
    """Build a corpus of mostly web documents, where code only appears mixed with web text."""
    rng = random.Random(2)
    word_counts = [{"web": 256}] * 7 + [{"law": 128}] * 2 + [{"code": 192, "web": 64}]
    return make_documents_df(
        spark, [(n, text(rng, **word_counts[n % 10])) for n in range(2000)]
    )


def test_posteriors_match_domain_proportions(model, docs):
    (profile,) = collect_rows(model.profile(docs.filter("doc_id = 9")))
    assert profile["posteriors"] == pytest.approx([0.75, 0, 0.25], abs=0.02)


def test_expected_tokens_match_targets_and_copies_match_rates(model, docs):
    mix = fit_mix(docs, model, {"code": 2, "law": 1, "web": 1}, total_tokens=200_000)
    rates = collect_rows(mix.rates)
    targets = [100_000, 50_000, 50_000]
    assert list(mix.expected.values()) == pytest.approx(targets, abs=20)
    assert count_tokens_by_domain(rates, lambda row: row["rate"]) == pytest.approx(
        targets, abs=20
    )
    assert count_tokens_by_domain(rates, lambda row: row["copies"]) == pytest.approx(
        targets, rel=0.1
    )
    assert all(
        row["rate"] >= 0 and abs(row["copies"] - row["rate"]) < 1 for row in rates
    )

    resampled_df = mix.resample(docs)
    copy_counts = Counter(
        doc_id for (doc_id,) in collect_tuples(resampled_df, "doc_id")
    )
    assert resampled_df.columns == docs.columns
    assert copy_counts == Counter({row["doc_id"]: row["copies"] for row in rates})


def test_rare_domain_is_upsampled_to_target(spark, model):
    rng = random.Random(3)
    word_counts = [{"web": 64}] * 60 + [{"code": 64}] * 39 + [{"law": 64}]
    skewed_df = make_documents_df(
        spark, [(n, text(rng, **word_counts[n % 100])) for n in range(500)]
    )
    mix = fit_mix(skewed_df, model, {"code": 1, "law": 1, "web": 1})
    assert mix.converged and mix.targets["law"] > 30 * mix.available["law"]
    assert mix.expected == pytest.approx(mix.targets, rel=1e-4)


def test_infeasible_targets_clamp_rates_and_are_logged(model, docs, caplog):
    mix = fit_mix(docs, model, {"code": 1}, max_rate=2)
    rates = dict(collect_tuples(mix.rates, "doc_id", "rate"))
    assert [rates[0], rates[7], rates[9]] == pytest.approx([0, 0, 2], abs=1e-3)
    assert not mix.converged and "misses its targets" in caplog.text


def test_rates_match_least_squares_solution_with_edge_case_rows(model, docs, odd_docs):
    mix = fit_mix(docs.union(odd_docs), model, temperature=1.2, tolerance=1e-6)
    rates = collect_rows(mix.rates)
    sqrt_tokens = np.sqrt([row["n_tokens"] for row in rates])
    design_matrix = (
        np.array([row["posteriors"] for row in rates]) * sqrt_tokens[:, None]
    ).T
    token_deltas = np.subtract(list(mix.targets.values()), list(mix.available.values()))
    expected_rates = 1 + np.linalg.lstsq(design_matrix, token_deltas)[0] / sqrt_tokens
    assert [row["rate"] for row in rates] == pytest.approx(expected_rates, abs=1e-4)


def test_domain_ties_break_alphabetically(spark, vocabulary, docs):
    tied_df = spark.createDataFrame(
        [("same", "b"), ("same", "a")], "text string, domain string"
    )
    mix = fit_mix(docs.limit(3), fit_domain_model(tied_df, vocabulary))
    assert collect_tuples(mix.rates, "domain") == [("a",)] * 3


def test_resample_without_labels_leaves_edge_case_rows_unchanged(
    spark, vocabulary, odd_docs
):
    empty_model = fit_domain_model(
        spark.createDataFrame([], "text string, domain string"), vocabulary
    )
    assert collect_tuples(
        fit_mix(odd_docs, empty_model).resample(odd_docs)
    ) == collect_tuples(odd_docs)


@pytest.mark.parametrize("weights", [{"poems": 1}, {"law": -1, "web": 2}, {}])
def test_rejects_invalid_weights(model, docs, weights):
    with pytest.raises(ValueError):
        fit_mix(docs.limit(1), model, weights)


def test_mixing_rates_rebalance_sample_by_language(spark, sample_dir, sample):
    languages = dict(sample("documents", "doc_id", "lang"))
    rates = collect_rows(mixing_rates(spark, sample_dir))
    labelled_ids = sample("labels", "doc_id")
    unlabelled = [row for row in rates if (row["doc_id"],) not in labelled_ids]
    assert (
        np.mean([row["domain"] == languages[row["doc_id"]] for row in unlabelled])
        > 0.95
    )
    input_tokens = count_tokens_by_domain(rates, lambda row: 1)
    targets = input_tokens.sum() * np.sqrt(input_tokens) / np.sqrt(input_tokens).sum()
    assert count_tokens_by_domain(rates, lambda row: row["rate"]) == pytest.approx(
        targets, rel=1e-3
    )


def test_single_copy_texts_are_not_shuffled(model, docs):
    mix = fit_mix(docs, model, temperature=1.2)
    copies = dict(collect_tuples(mix.rates, "doc_id", "copies"))
    resampled_df = mix.resample(docs)
    assert Counter(
        doc_id for (doc_id,) in collect_tuples(resampled_df, "doc_id")
    ) == Counter(copies)
    num_dropped_or_repeated = sum(count != 1 for count in copies.values())
    assert (
        sum(measure_shuffles(resampled_df, "text"))
        <= num_dropped_or_repeated
        < len(copies) / 3
    )
