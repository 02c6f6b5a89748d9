"""A quality classifier: logistic regression on hashed word n-grams.

It is trained with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches",
2013). The examples are hash-partitioned by a ``lane`` column. In each epoch, every partition starts
from the shared state and trains on its examples sequentially, and the resulting states are then
averaged. The number of buckets is fixed, so broadcast and collected data do not grow with the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightdock.llm.hashed_ngrams import NgramHasher
from freightdock.llm.rows import bounded_sample, select_rows_by_ids, sanitize_text
from freightdock.llm.tasks import (
    Batches,
    map_batches,
    sizes_to_offsets,
    split_batches,
    group_consecutive,
)
from freightdock.llm.vectors import sigmoid
from freightdock.runtime import materialise, ship_library

_CHUNK_BYTES = 1 << 20
_STATE_DELTA_SCHEMA = "bucket bigint, z double, n double"


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader optimiser with per-coordinate learning rates.

    The state has one column per weight and two rows: ``z``, the cumulative gradient minus the
    proximal terms, and ``n``, the sum of squared gradients.
    """

    alpha: float = 2.0
    beta: float = 0.5
    l1: float = 0.02
    l2: float = 0.01

    def __post_init__(self) -> None:
        if min(self.alpha, self.beta) <= 0 or min(self.l1, self.l2) < 0:
            raise ValueError("alpha and beta must be positive, l1 and l2 not negative")

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute the weights from ``state``. A weight is exactly 0 unless ``abs(z) > l1``."""
        z, n = state
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, buckets: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` in place with one example, whose ``buckets`` must be distinct."""
        z, n = active_state = state[:, buckets]
        weights = self.weights(active_state)
        gradient = (sigmoid(weights @ values) - label) * values
        new_n = n + gradient**2
        sigma = (np.sqrt(new_n) - np.sqrt(n)) / self.alpha
        state[:, buckets] = z + gradient - sigma * weights, new_n


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per hash bucket and a bias. See ``fit_quality_model``."""

    hasher: NgramHasher
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace a ``score`` column, from 0 to 1, computed from each full ``text``.

        The score depends only on the text, so duplicate rows and identical texts score the same.
        Null or empty text is scored from the bias alone. Long texts are not truncated and use
        memory proportional to their length. Other columns are preserved, empty input returns no
        rows, and no shuffle is needed.
        """
        ship_library(docs.sparkSession)
        return docs.withColumn("score", self._score())

    def keep_good(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Return the rows of ``docs`` that score at least ``threshold``, unchanged."""
        ship_library(docs.sparkSession)
        return docs.filter(self._score() >= threshold)

    def _score(self) -> Column:
        def score(texts: pa.Array) -> pa.Array:
            dot_products = [np.empty(0)]
            for batch in split_batches(
                [pa.record_batch({"text": texts})], _CHUNK_BYTES
            ):
                rows, buckets, values = self.hasher.vectors(batch["text"])
                dot_products.append(
                    np.bincount(rows, values * self.weights[buckets], batch.num_rows)
                )
            return pa.array(sigmoid(np.concatenate(dot_products) + self.bias))

        return F.arrow_udf(score, "double")(sanitize_text())


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    hasher: NgramHasher = NgramHasher(),
    optimiser: Ftrl = Ftrl(),
    epochs: int = 3,
    max_examples: int = 20_000,
    lane_examples: int = 1_000,
) -> QualityModel:
    """Train on ``docs`` (``doc_id``, ``text``) joined to ``labels`` (``doc_id``, ``quality``).

    Uses at most ``max_examples`` labelled documents, in partitions of about ``lane_examples``.
    Examples are partitioned and ordered by a hash of their id, so the model does not depend on the
    cluster, the input partitioning or task retries.

    Labels other than 0 and 1, labels without a document and null ids are ignored. Duplicate ids
    count once, as low quality if any of their labels is 0. With no examples, every text scores 0.5.
    """
    if min(epochs, max_examples, lane_examples) < 1:
        raise ValueError("epochs, max_examples and lane_examples must be positive")
    examples = _partition_examples(docs, labels, max_examples, lane_examples)
    # The last column is the bias, treated as a feature present in every text.
    state = np.zeros((2, hasher.size + 1))
    for _ in range(epochs):
        train_epoch = partial(
            _train_lanes, start=state, hasher=hasher, optimiser=optimiser
        )
        state = state + _average_state_deltas(
            map_batches(examples, train_epoch, _STATE_DELTA_SCHEMA), state.shape
        )
    weights = optimiser.weights(state)
    return QualityModel(hasher, weights[:-1], float(weights[-1]))


def _partition_examples(
    docs: DataFrame, labels: DataFrame, limit: int, lane_examples: int
) -> DataFrame:
    """Sample the examples, partition them by ``lane`` and sort each partition in training order."""
    doc_id = F.col("doc_id").cast("long")
    valid_labels = labels.select(doc_id, F.col("quality").try_cast("int")).filter(
        "quality IN (0, 1)"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = materialise(bounded_sample(valid_labels, "doc_id", limit))
    num_partitions = max(math.ceil(sample.count() / lane_examples), 1)
    return materialise(
        select_rows_by_ids(docs.select(doc_id, "text"), sample, "doc_id")
        .withColumn("lane", F.pmod(F.xxhash64("doc_id"), num_partitions))
        .repartitionById(num_partitions, F.col("lane").cast("int"))
        .sortWithinPartitions(F.xxhash64("doc_id"), "doc_id")
        .select("lane", "quality", sanitize_text())
    )


def _train_lanes(
    batches: Batches, start: np.ndarray, hasher: NgramHasher, optimiser: Ftrl
) -> Batches:
    """Train one epoch on each ``lane`` and yield its state delta relative to ``start``."""
    for _, lane_batches in group_consecutive(batches, "lane"):
        state = start.copy()
        for batch in split_batches(lane_batches, _CHUNK_BYTES):
            rows, buckets, values = hasher.vectors(batch["text"])
            offsets = sizes_to_offsets(np.bincount(rows, minlength=batch.num_rows))
            for begin, end, label in zip(
                offsets, offsets[1:], batch["quality"].to_pylist()
            ):
                buckets_with_bias = np.append(buckets[begin:end], hasher.size)
                optimiser.learn(
                    state, buckets_with_bias, np.append(values[begin:end], 1.0), label
                )
        changed = np.append(
            np.flatnonzero((state != start).any(axis=0)[:-1]), hasher.size
        )
        yield pa.record_batch(
            [changed, *(state - start)[:, changed]], ["bucket", "z", "n"]
        )


def _average_state_deltas(deltas: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Average the deltas across partitions. Each one emits a bias row, so all are counted."""
    totals = (
        deltas.groupBy("bucket").agg(F.count("*"), F.sum("z"), F.sum("n")).toArrow()
    )
    buckets, partition_counts, *sums = (column.to_numpy() for column in totals.columns)
    total_delta = np.zeros(shape)
    total_delta[:, buckets] = sums
    return total_delta / partition_counts.max(initial=1)
