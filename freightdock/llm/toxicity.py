"""A toxicity classifier trained to be insensitive to which identity group a text mentions.

The model is a logistic regression on length-normalized word and stem counts. Its loss includes a
counterfactual penalty (Garg et al., "Counterfactual Fairness in Text Classification through
Robustness", 2019): the squared change in the logit when the identity terms in a labelled sentence
are swapped.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightdock.llm.identity_terms import (
    IDENTITY_TERMS,
    IdentityTerms,
    generate_counterfactuals,
)
from freightdock.llm.rows import bounded_sample, select_rows_by_ids, sanitize_text
from freightdock.llm.tasks import Batches, map_batches, sizes_to_offsets, split_batches
from freightdock.llm.vectors import sigmoid
from freightdock.llm.word_features import FeatureCounts, count_features
from freightdock.runtime import materialise, ship_library

# Counts are divided by (1 + words / _TYPICAL_WORD_COUNT) ** _LENGTH_NORM_EXPONENT, so the number of
# insults needed to classify a text as toxic grows sublinearly with its length.
_TYPICAL_WORD_COUNT = 100
_LENGTH_NORM_EXPONENT = 0.75
# Minimum ratio of a feature's frequency in toxic texts to its frequency in clean texts.
_MIN_RATIO = 3.0
_ITERATIONS = 600
_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Features and their non-negative weights, as fitted by ``fit_toxicity``."""

    features: pa.Array
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column with the toxicity of each ``text``, from 0 to 1.

        The score depends only on the text, so duplicate rows score the same. Null or empty text
        gets the lowest possible score. Long texts are not truncated, and memory use is proportional
        to their length. Other columns are preserved, and empty input returns no rows.
        """
        ship_library(docs.sparkSession)
        return docs.withColumn("score", self._score())

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
        ship_library(docs.sparkSession)
        return docs.filter(self._score() < threshold)

    def _score(self) -> Column:
        def score(texts: pa.Array) -> pa.Array:
            logits = [np.empty(0)]
            for batch in split_batches(
                [pa.record_batch({"text": texts})], _CHUNK_BYTES
            ):
                counts = count_features(batch["text"], self.features)
                contributions = (
                    _length_normalized_counts(counts) * self.weights[counts.features]
                )
                logits.append(
                    self.bias + np.bincount(counts.rows, contributions, batch.num_rows)
                )
            return pa.array(sigmoid(np.concatenate(logits)))

        return F.arrow_udf(score, "double")(sanitize_text())


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_features: int = 2048,
    counterfactual_weight: float = 1.0,
    identity_terms: IdentityTerms = IDENTITY_TERMS,
    ridge: float = 1.0,
) -> ToxicityModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``) that have ``labels`` (``doc_id``, ``toxic``).

    Uses at most ``max_examples`` labelled documents, up to half from each class. Executors select
    the ``max_features`` features most associated with toxic texts and vectorize the examples; only
    the resulting sparse matrix is collected to the driver to fit the weights.

    Null ids and labels other than 0 and 1 are ignored. Duplicate ids and texts count once, as toxic
    if any of their labels is toxic. If either class has no examples, nothing is scored as toxic.
    """
    examples = _sample_examples(docs, labels, max_examples)
    class_counts = dict(examples.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return ToxicityModel(pa.array([], pa.string()), np.empty(0), -np.inf)
    names, strengths = _select_features(examples, class_counts, max_features)
    schema = "doc_id bigint, toxic int, features array<bigint>, densities array<double>"
    design = map_batches(
        examples, partial(_build_design_batches, names=names), schema
    ).toArrow()
    penalty = counterfactual_weight * _compute_swap_moments(
        examples, names, identity_terms
    )
    # Regularize weakly supported features more strongly so they do not overfit label noise.
    penalty += np.diag(ridge / strengths**2 / design.num_rows)
    weights, bias = _minimise_log_loss(design.sort_by("doc_id"), penalty)
    return ToxicityModel(names.filter(weights > 0), weights[weights > 0], bias)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    doc_id = F.col("doc_id").cast("long")
    valid_labels = labels.select(doc_id, F.col("toxic").try_cast("int")).filter(
        "toxic IN (0, 1)"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    class_dfs = (valid_labels.filter(F.col("toxic") == label) for label in (0, 1))
    clean, toxic = (bounded_sample(df, "doc_id", max_examples // 2) for df in class_dfs)
    sampled = select_rows_by_ids(
        docs.select(doc_id, "text"), clean.union(toxic), "doc_id"
    )
    # Deduplicate by digest to avoid shuffling the texts of a large duplicate group to one task.
    sampled = materialise(sampled.withColumn("text", sanitize_text()))
    agg_exprs = (F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    deduplicated = (
        sampled.groupBy(F.sha2("text", 256)).agg(*agg_exprs).select("doc_id", "toxic")
    )
    return sampled.drop("toxic").join(F.broadcast(materialise(deduplicated)), "doc_id")


def _select_features(
    examples: DataFrame, class_counts: dict[int, int], max_features: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the features overrepresented in toxic texts, and the evidence for each in nats.

    A long text can contain almost any stem by chance, so each text's contribution is weighted by
    the feature's density in that text.
    """
    stat_columns = ("toxic_texts", "toxic", "clean")

    def count_doc_frequencies(batches: Batches) -> Batches:
        for batch in split_batches(batches, _CHUNK_BYTES):
            counts = count_features(batch["text"])
            toxic = batch["toxic"].to_numpy()[counts.rows]
            presence = _length_normalized_counts(counts).clip(max=1)
            frequencies = (
                np.bincount(counts.features, weights, len(counts.names)).astype(float)
                for weights in (toxic, presence * toxic, presence * (1 - toxic))
            )
            yield pa.record_batch([counts.names, *frequencies], ["name", *stat_columns])

    schema = "name string, toxic_texts double, toxic double, clean double"
    partial_counts = map_batches(examples, count_doc_frequencies, schema)
    totals = partial_counts.groupBy("name").agg(
        *(F.sum(col).alias(col) for col in stat_columns)
    )
    # Round so that floating-point summation order across tasks cannot break ties between features.
    ratio = F.round(
        (F.col("toxic") / class_counts[1])
        / ((F.col("clean") + 1) / (class_counts[0] + 1)),
        6,
    )
    top_features = (
        totals.filter((F.col("toxic_texts") > 1) & (ratio >= _MIN_RATIO))
        .select("name", (F.log("toxic_texts") * F.log(ratio)).alias("strength"))
        .orderBy(F.desc("strength"), "name")
        .limit(max_features)
        .toArrow()
    )
    return top_features["name"].combine_chunks(), top_features["strength"].to_numpy()


def _length_normalized_counts(counts: FeatureCounts) -> np.ndarray:
    return (
        counts.counts
        / (1 + counts.words_per_text[counts.rows] / _TYPICAL_WORD_COUNT)
        ** _LENGTH_NORM_EXPONENT
    )


def _build_design_batches(batches: Batches, names: pa.Array) -> Batches:
    for batch in split_batches(batches, _CHUNK_BYTES):
        counts = count_features(batch["text"], names)
        offsets = sizes_to_offsets(
            np.bincount(counts.rows, minlength=batch.num_rows)
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "toxic": batch["toxic"],
                "features": pa.ListArray.from_arrays(offsets, counts.features),
                "densities": pa.ListArray.from_arrays(
                    offsets, _length_normalized_counts(counts)
                ),
            }
        )


def _compute_swap_moments(
    examples: DataFrame, names: pa.Array, terms: IdentityTerms
) -> np.ndarray:
    """Compute ``M`` such that ``w @ M @ w`` is the mean squared logit change over all swaps."""
    compute_moments = partial(_partial_swap_moments, names=names, terms=terms)
    sums = (
        map_batches(examples, compute_moments, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
    )
    cells, values = (column.to_numpy() for column in sums.toArrow().columns)
    flat = np.zeros(len(names) ** 2 + 1)
    flat[cells] = values
    return flat[:-1].reshape(len(names), len(names)) / max(flat[-1], 1)


def _partial_swap_moments(
    batches: Batches, names: pa.Array, terms: IdentityTerms
) -> Batches:
    """Yield summed products of feature deltas per matrix cell. Cell -1 holds the swap count."""
    for batch in split_batches(batches, _CHUNK_BYTES):
        pair_counts = [
            count_features(side, names)
            for side in generate_counterfactuals(batch["text"], terms)
        ]
        cells = np.concatenate(
            [side.rows * len(names) + side.features for side in pair_counts]
        )
        cells, cell_indices = np.unique(cells, return_inverse=True)
        deltas = np.bincount(
            cell_indices,
            np.append(
                _length_normalized_counts(pair_counts[0]),
                -_length_normalized_counts(pair_counts[1]),
            ),
        )
        swaps, features = np.divmod(cells[deltas != 0], max(len(names), 1))
        changed_features, columns = np.unique(features, return_inverse=True)
        delta_matrix = np.zeros(
            (len(pair_counts[0].words_per_text), len(changed_features))
        )
        delta_matrix[swaps, columns] = deltas[deltas != 0]
        yield pa.record_batch(
            {
                "cell": np.append(
                    np.add.outer(changed_features * len(names), changed_features), -1
                ),
                "value": np.append(delta_matrix.T @ delta_matrix, len(delta_matrix)),
            }
        )


def _minimise_log_loss(
    design: pa.Table, penalty: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit weights ``w >= 0`` and a bias to minimise the balanced log loss plus ``w @ penalty @ w``.

    Uses accelerated projected gradient descent, with a safe step size for each weight derived from
    a diagonal bound on the curvature.
    """
    labels = design["toxic"].to_numpy()
    feature_lists = design["features"].combine_chunks()
    rows = feature_lists.value_parent_indices().to_numpy()
    features = feature_lists.flatten().to_numpy()
    values = design["densities"].combine_chunks().flatten().to_numpy()
    sample_weights = 0.5 / np.bincount(labels)[labels]
    penalty_indices = np.nonzero(penalty)

    def compute_logits(params: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values * params[features], len(labels)) + params[-1]

    def compute_gradient(errors: np.ndarray, penalty_terms: np.ndarray) -> np.ndarray:
        loss_gradient = np.bincount(
            features, values * (sample_weights * errors)[rows], len(penalty)
        )
        return np.append(
            loss_gradient
            + 2 * np.bincount(penalty_indices[0], penalty_terms, len(penalty)),
            sample_weights @ errors,
        )

    curvature = compute_gradient(
        compute_logits(np.ones(len(penalty) + 1)) / 4, np.abs(penalty[penalty_indices])
    )
    params = lookahead = np.zeros(len(penalty) + 1)
    for step in range(_ITERATIONS):
        gradient = compute_gradient(
            sigmoid(compute_logits(lookahead)) - labels,
            penalty[penalty_indices] * lookahead[penalty_indices[1]],
        )
        updated = lookahead - gradient / curvature
        # Cap the bias so a text with no matching features is clean, even with little training data.
        updated = np.append(updated[:-1].clip(min=0), min(updated[-1], -1.0))
        params, lookahead = updated, updated + step / (step + 3) * (updated - params)
    return params[:-1], float(params[-1])
