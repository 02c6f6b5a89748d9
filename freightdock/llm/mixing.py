"""Resample a corpus to target domain weights when a document can belong to several domains.

Each document gets a sampling rate, its expected number of copies, and contributes
``rate * tokens * posterior`` to each domain's expected token count. The rates are fitted by
accelerated projected gradient descent to minimise the squared errors between those totals and their
targets, each divided by the domain's current size.

At each step, a document's gradient is its posteriors times one small vector of relative residuals,
so a task can replay all previous steps from those vectors. Each iteration is one scan of the
posteriors and one aggregation: rates are never stored or shuffled, and failed tasks can be retried.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightdock.llm.domains import DomainModel
from freightdock.llm.rows import document_key, uniform
from freightdock.llm.tasks import Batches, map_batches
from freightdock.llm.vectors import to_matrix
from freightdock.operators.sieve import BloomFilter
from freightdock.operators.skew import skew_join
from freightdock.runtime import materialise

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mix:
    """Fitted sampling rates, with the available, target and expected token counts per domain.

    ``rates`` has one row per document: ``doc_id``, ``n_tokens``, its most likely ``domain``, the
    ``posteriors`` in domain order, ``rate``, the sampled number of ``copies``, and its ``key``.
    ``converged`` is true if every expected total is within tolerance of its target.
    """

    rates: DataFrame
    available: dict[str, float]
    targets: dict[str, float]
    expected: dict[str, float]
    converged: bool

    def resample(self, docs: DataFrame) -> DataFrame:
        """Return each row of the fitted documents, unchanged, ``copies`` times.

        Rows with one copy, the majority when reweighting is mild, bypass the shuffle. Rows that
        were not seen during fitting are also returned once.
        """
        copies = (
            self.rates.filter("copies != 1")
            .groupBy("key")
            .agg(F.max("copies").alias("n"))
        )
        copies = materialise(copies)
        bloom_filter = BloomFilter.of(copies.select("key.doc_id"))
        doc_id = F.col("doc_id")
        candidates = bloom_filter.candidates(docs, doc_id)
        keyed = candidates.select(
            document_key().alias("key"), F.struct("*").alias("row")
        )
        sampled = (
            skew_join(keyed, copies, ["key"], "left").fillna({"n": 1}).filter("n > 0")
        )
        replicated = sampled.selectExpr("row", "explode(sequence(1L, n))").select(
            "row.*"
        )
        return bloom_filter.others(docs, doc_id).union(replicated)


def fit_mix(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float] | None = None,
    *,
    temperature: float = 2.0,
    total_tokens: float | None = None,
    max_rate: float = math.inf,
    tolerance: float = 1e-4,
    max_iterations: int = 100,
) -> Mix:
    """Fit non-negative sampling rates so ``docs`` (``doc_id``, ``text``) match the target weights.

    ``weights`` need not sum to 1, and omitted domains get zero weight. By default, each domain's
    current share is raised to the power ``1 / temperature``. The target size is ``total_tokens``,
    which defaults to the current token count. Rates are uncapped unless ``max_rate`` is set.

    The fit converges when each total is within the relative ``tolerance`` of its target. If the
    totals plateau first because the targets are infeasible, or ``max_iterations`` is reached, the
    closest totals are kept, a warning is logged and ``converged`` is false.

    Each rate is rounded up or down to ``copies`` using a document hash, so reruns are deterministic.
    Null and empty texts count as one token, and long texts are not truncated. Ties for a row's
    ``domain`` go to the first in domain order. Rows with null or duplicate ids are treated like any
    other row, extra columns are ignored, and empty input produces no rates.
    """
    if max_rate <= 0 or temperature <= 0 or (total_tokens or 0) < 0:
        raise ValueError(
            "max_rate and temperature must be positive, total_tokens not negative"
        )
    profile = materialise(model.profile(docs))
    compute_totals = partial(_expected_tokens, profile, len(model.domains))
    available, _ = compute_totals(_GradientDescent(1.0, np.inf))
    token_budget = available.sum() if total_tokens is None else total_tokens
    targets = token_budget * _normalize_weights(
        model.domains, weights, available ** (1 / temperature)
    )

    descent = _GradientDescent(
        min(token_budget / max(available.sum(), 1), max_rate), max_rate
    )
    expected = lookahead = descent.start * available
    # For domains with a zero target, the tolerance is relative to their available tokens.
    atol = tolerance * np.where(targets > 0, targets, available)
    for _ in range(max_iterations):
        residual = (lookahead - targets) / np.maximum(available, 1)
        descent = _GradientDescent(descent.start, max_rate, (*descent.gaps, residual))
        previous, (expected, lookahead) = expected, compute_totals(descent)
        if _within_tolerance(expected, targets, atol) or _within_tolerance(
            expected, previous, atol / 100
        ):
            break
    if not (converged := _within_tolerance(expected, targets, atol)):
        deviations = dict(zip(model.domains, (expected - targets).round().tolist()))
        logger.warning("the mix misses its targets by so many tokens: %s", deviations)

    schema = f"{profile.schema.toDDL()}, rate double"
    top_domain_index = F.array_position("posteriors", F.array_max("posteriors")).cast(
        "int"
    )
    rates = map_batches(profile, descent.with_rates, schema).select(
        "key.doc_id",
        "n_tokens",
        F.element_at(F.lit(list(model.domains)), top_domain_index).alias("domain"),
        "posteriors",
        "rate",
        F.floor(F.col("rate") + uniform("mix", "key")).alias("copies"),
        "key",
    )
    domain_totals = (
        dict(zip(model.domains, totals.tolist()))
        for totals in (available, targets, expected)
    )
    return Mix(rates, *domain_totals, converged)


@dataclass(frozen=True)
class _GradientDescent:
    """Replayable history of gradient descent steps from the initial rate ``start``.

    Documents are weighted by token count and posteriors sum to 1, so a step size of 1 is stable.
    """

    start: float
    max_rate: float
    gaps: Sequence[np.ndarray] = ()

    def replay(self, posteriors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the documents' current rates and the lookahead point for the next gradient."""
        rates = lookahead = np.full(len(posteriors), self.start)
        for step, residual in enumerate(self.gaps):
            updated = (lookahead - posteriors @ residual).clip(0, self.max_rate)
            rates, lookahead = updated, updated + step / (step + 3) * (updated - rates)
        return rates, lookahead

    def with_rates(self, batches: Batches) -> Batches:
        for batch in filter(len, batches):
            rates, _ = self.replay(to_matrix(batch["posteriors"]))
            yield batch.append_column("rate", pa.array(rates))

    def domain_tokens(self, batches: Batches) -> Batches:
        for batch in filter(len, batches):
            posteriors, token_counts = (
                to_matrix(batch["posteriors"]),
                batch["n_tokens"].to_numpy(),
            )
            current, lookahead = (
                rates * token_counts @ posteriors for rates in self.replay(posteriors)
            )
            yield pa.record_batch(
                {"domain": np.arange(len(current)), "now": current, "ahead": lookahead}
            )


def _expected_tokens(
    profile: DataFrame, domains: int, descent: _GradientDescent
) -> np.ndarray:
    """Return the expected tokens per domain at the current rates and at the lookahead point."""
    schema = "domain bigint, now double, ahead double"
    partial_sums = map_batches(profile.drop("key"), descent.domain_tokens, schema)
    totals = np.zeros((2, domains))
    for domain, *sums in partial_sums.groupBy("domain").sum("now", "ahead").collect():
        totals[:, domain] = sums
    return totals


def _within_tolerance(
    totals: np.ndarray, reference: np.ndarray, atol: np.ndarray
) -> bool:
    return bool((np.abs(totals - reference) <= atol).all())


def _normalize_weights(
    domains: Sequence[str], weights: Mapping[str, float] | None, default: np.ndarray
) -> np.ndarray:
    if weights is None:
        return default / (default.sum() or 1)
    if unknown := set(weights) - set(domains):
        raise ValueError(f"the classifier knows no domain {sorted(unknown)}")
    values = np.array([weights.get(domain, 0) for domain in domains], float)
    if not (np.isfinite(values).all() and values.min() >= 0 and values.sum() > 0):
        raise ValueError("weights must be finite, not negative and not all zero")
    return values / values.sum()
