"""Domain classifier that estimates the fraction of a document's tokens in each domain."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightdock.llm.rows import DOCUMENT_KEY_TYPE, document_key, sanitize_text
from freightdock.llm.tasks import (
    Batches,
    map_batches,
    sizes_to_offsets,
    split_batches,
    concat_ranges,
)
from freightdock.llm.tokens import Vocabulary

# Limits model size: it stores a weight per domain and token id, and is shipped to every task.
MAX_DOMAINS = 256
UNKNOWN_DOMAIN = "unknown"

_END_ID = 0
_PASSAGE_TOKENS = 64
# Weight of the pooled token distribution when interpolated with each domain's distribution.
_SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainModel:
    """Multinomial naive Bayes over token ids. Use ``fit_domain_model`` to train one."""

    vocabulary: Vocabulary
    domains: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def profile(self, docs: DataFrame) -> DataFrame:
        """Return the ``key``, ``n_tokens`` and domain ``posteriors`` for each row of ``docs``.

        Passages are classified independently and averaged, weighted by token count, so a document
        that is half in one domain scores one half for it. Null text is treated as empty, and every
        text includes an end token.
        """

        def classify(batches: Batches) -> Batches:
            for batch in split_batches(batches):
                token_ids, offsets = self.vocabulary.encode(batch["text"], _END_ID)
                probs = self._posteriors(token_ids, offsets).ravel()
                posteriors = pa.FixedSizeListArray.from_arrays(probs, len(self.domains))
                columns = [
                    batch["key"],
                    np.diff(offsets),
                    posteriors.cast(pa.list_(pa.float64())),
                ]
                yield pa.record_batch(columns, ["key", "n_tokens", "posteriors"])

        schema = f"key {DOCUMENT_KEY_TYPE}, n_tokens bigint, posteriors array<double>"
        return map_batches(
            docs.select(document_key().alias("key"), sanitize_text()), classify, schema
        )

    def _posteriors(self, token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        lengths = np.diff(offsets)
        passage_counts = np.maximum(lengths // _PASSAGE_TOKENS, 1)
        passage_indices = concat_ranges(np.zeros_like(passage_counts), passage_counts)
        starts = (
            np.repeat(offsets[:-1], passage_counts) + passage_indices * _PASSAGE_TOKENS
        )
        scores = [
            np.add.reduceat(weights.take(token_ids), starts)
            for weights in self.log_likelihoods
        ]
        logits = np.column_stack(scores) + self.log_priors
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        expected_tokens = (
            exp_logits
            * (np.diff(starts, append=len(token_ids)) / exp_logits.sum(axis=1))[:, None]
        )
        return (
            np.add.reduceat(expected_tokens, sizes_to_offsets(passage_counts)[:-1])
            / lengths[:, None]
        )


def fit_domain_model(labelled: DataFrame, vocabulary: Vocabulary) -> DomainModel:
    """Fit a model from the token counts of ``text`` per ``domain`` in ``labelled``.

    Rows with a null domain are ignored. If none remain, the model has a single unknown domain.
    """
    rows = labelled.select(F.col("domain").cast("string"), sanitize_text()).dropna()
    domain_rows = rows.select("domain").distinct().limit(MAX_DOMAINS + 1).collect()
    if len(domain_rows) > MAX_DOMAINS:
        raise ValueError(f"the labelled table has more than {MAX_DOMAINS} domains")
    domains = tuple(sorted(row.domain for row in domain_rows)) or (UNKNOWN_DOMAIN,)
    vocab_size = vocabulary.size

    def count_tokens(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            token_ids, offsets = vocabulary.encode(batch["text"], _END_ID)
            domain_ids = pc.index_in(
                batch["domain"], value_set=pa.array(domains)
            ).to_numpy()
            flat_indices = (
                np.repeat(domain_ids.astype(np.int64) * vocab_size, np.diff(offsets))
                + token_ids
            )
            yield pa.record_batch(
                list(np.unique(flat_indices, return_counts=True)), ["cell", "tokens"]
            )

    totals = (
        map_batches(rows, count_tokens, "cell bigint, tokens bigint")
        .groupBy("cell")
        .sum("tokens")
    )
    flat_indices, token_counts = (
        column.to_numpy() for column in totals.toArrow().columns
    )
    counts = (
        np.bincount(flat_indices, token_counts, len(domains) * vocab_size).reshape(
            -1, vocab_size
        )
        + 1 / vocab_size
    )
    domain_probs = counts / counts.sum(axis=1, keepdims=True)
    pooled_probs = counts.sum(axis=0) / counts.sum()
    # Dividing by the pooled distribution keeps the sums small without changing the posteriors.
    ratios = np.where(
        counts.sum(axis=0) >= 1,
        (1 - _SMOOTHING) * domain_probs / pooled_probs + _SMOOTHING,
        1,
    )
    priors = counts.sum(axis=1) / counts.sum()
    return DomainModel(
        vocabulary, domains, np.log(priors), np.log(ratios).astype(np.float32)
    )
