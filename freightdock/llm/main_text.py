"""Extract the main text of web pages as the maximum-scoring subsequence of their tokens.

Words have positive scores and tags have negative scores, so an article is a high-scoring span
between menus and link lists (Pasternack and Roth, "Extracting Article Text from the Web with Maximum
Subsequence Segmentation", 2009). Scores come from a logistic regression model, fitted on labelled
pages, that predicts whether a token belongs to the main text. Enclosing tags and their class names
are only used as model features: no words are filtered out before the scan.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightdock.llm.markup import parse
from freightdock.llm.page_features import PRIORS, Features, Token, tokenize_page
from freightdock.llm.rows import sanitize_text
from freightdock.llm.tasks import Batches, map_batches
from freightdock.llm.vectors import sigmoid
from freightdock.runtime import ship_library

BLOCK_SEPARATOR = "\n\n"

# Tag penalty, in words, per nat of the tag's negative log-probability of being in the main text.
_WORDS_PER_NAT = 3.0
# Text with a main-text probability below this threshold does not offset its enclosing tags' penalty.
_UNLIKELY = 0.1
# Strength of the L2 regularization towards the prior weights, in labelled tokens.
_PRIOR_STRENGTH = 4.0
_ITERATIONS = 300


@dataclass(frozen=True)
class MainTextModel:
    """Logistic model over token features. Defaults to the priors; train with ``fit_main_text``."""

    weights: Mapping[str, float] = field(default_factory=PRIORS.copy)

    def chance(self, features: Features) -> float:
        """Return the probability that a token with these features is main text; never 0 or 1."""
        logit = math.fsum(
            self.weights.get(name, 0.0) * value for name, value in features
        )
        return 1 / (1 + math.exp(-min(max(logit, -30), 30)))

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add or replace the ``text`` column with the main text of each page's full ``html``.

        The text is the highest-scoring span, excluding low-probability blocks, such as adverts,
        between its likely blocks. Character references are decoded, whitespace within a block is
        collapsed to one space, and blocks are joined by a blank line. Ties go to the first span.

        Null or empty pages, and pages with no likely block, produce an empty string. Malformed HTML
        is parsed on a best-effort basis, and long pages are processed in full, in linear time and
        memory. Rows are processed independently, without a shuffle: duplicates are preserved and
        empty input returns no rows.
        """

        def extract_batch(htmls: pa.Array) -> pa.Array:
            predict_proba = lru_cache(maxsize=4096)(self.chance)
            return pa.array(
                [_extract_main_text(html.as_py(), predict_proba) for html in htmls],
                pa.string(),
            )

        ship_library(pages.sparkSession)
        return pages.withColumn(
            "text", F.arrow_udf(extract_batch, "string")(sanitize_text("html"))
        )


def fit_main_text(
    labelled_pages: DataFrame, max_contexts: int = 50_000
) -> MainTextModel:
    """Fit the model on pages with ``html`` and the expected ``text``, one block per line.

    Executors count how often each feature combination occurs in the main text. The weights are
    fitted on the ``max_contexts`` most frequent combinations and regularized towards their priors.
    Pages with null text are ignored. With no training data, the model uses the prior weights.
    """

    def count_features(batches: Batches) -> Batches:
        for batch in batches:
            counts = Counter()
            for html, text in zip(batch["html"], batch["text"]):
                counts.update(
                    _labelled_features(tokenize_page(parse(html.as_py())), text.as_py())
                )
            rows = [
                (json.dumps(sorted(features)), n * label, n)
                for (features, label), n in counts.items()
            ]
            if columns := [pa.array(column) for column in zip(*rows)]:
                yield pa.record_batch(columns, ["features", "within", "seen"])

    pages = labelled_pages.filter("text IS NOT NULL").select(
        sanitize_text("html"), sanitize_text()
    )
    contexts = (
        map_batches(
            pages, count_features, "features string, within bigint, seen bigint"
        )
        .groupBy("features")
        .agg(F.sum("within").alias("within"), F.sum("seen").alias("seen"))
        .orderBy(F.desc("seen"), "features")
        .limit(max_contexts)
        .toArrow()
    )
    return (
        MainTextModel(PRIORS | _fit_weights(contexts))
        if len(contexts)
        else MainTextModel()
    )


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Generate weak labels by setting ``text`` to the visible text of each page's ``article``.

    The label is null unless the ``html`` has exactly one ``article`` element.
    """

    def extract_article_text(html: str) -> str | None:
        page = parse(html)
        if sum(element.tag == "article" for element in page.elements) != 1:
            return None
        return _joined(
            token
            for token in tokenize_page(page)
            if ("in article", 1) in token.features
        )

    def label_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(html.as_py()) for html in htmls], pa.string()
        )

    ship_library(pages.sparkSession)
    return pages.withColumn(
        "text", F.arrow_udf(label_batch, "string")(sanitize_text("html"))
    )


def score_tokens(
    tokens: Sequence[Token], probabilities: Sequence[float]
) -> list[float]:
    """Score words by probability, and tags by log-probability less a penalty for unlikely adjacent text."""
    penalties = (
        token.words * max(1 - 2 * prob, 0) for token, prob in zip(tokens, probabilities)
    )
    padded = [0.0, *penalties, 0.0]
    return [
        token.words * prob
        or _WORDS_PER_NAT * math.log(prob) - _UNLIKELY * (prev_penalty + next_penalty)
        for token, prob, prev_penalty, next_penalty in zip(
            tokens, probabilities, padded, padded[2:]
        )
    ]


def best_region(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum span (Kadane's algorithm); empty if no score is positive."""
    best_sum = 0.0
    region = slice(0, 0)
    running_sum = 0.0
    start = 0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            running_sum, start = 0.0, position
        running_sum += score
        if running_sum > best_sum:
            best_sum = running_sum
            region = slice(start, position + 1)
    return region


def _extract_main_text(html: str, predict_proba: Callable[[Features], float]) -> str:
    tokens = tokenize_page(parse(html))
    region = best_region(
        score_tokens(tokens, [predict_proba(token.features) for token in tokens])
    )
    blocks = [token for token in tokens[region] if token.words]
    likely_indices = [
        i
        for i, block in enumerate(blocks)
        if predict_proba(block.features) >= _UNLIKELY
    ]
    if not likely_indices:
        return ""
    boilerplate_indices = set(range(likely_indices[0], likely_indices[-1])).difference(
        likely_indices
    )
    return _joined(
        block for i, block in enumerate(blocks) if i not in boilerplate_indices
    )


def _joined(blocks: Iterable[Token]) -> str:
    return BLOCK_SEPARATOR.join(block.text for block in blocks)


def _labelled_features(
    tokens: Sequence[Token], text: str
) -> Iterator[tuple[Features, bool]]:
    """Yield (features, label): true for blocks aligned with lines of ``text`` and tags between them."""
    lines = [
        normalized
        for line in text.split("\n")
        if (normalized := " ".join(line.split()))
    ]
    block_indices = [i for i, token in enumerate(tokens) if token.words]
    matches = SequenceMatcher(
        None, [tokens[i].text for i in block_indices], lines
    ).get_matching_blocks()
    matched_indices = {
        i for match in matches for i in block_indices[match.a : match.a + match.size]
    }
    first = min(matched_indices, default=-2)
    last = max(matched_indices, default=-2)
    for i, token in enumerate(tokens):
        if token.words:
            yield token.features, i in matched_indices
        elif i not in (first - 1, last + 1):
            # The two boundary tags are neither inside nor outside the text, so they get no label.
            yield token.features, first < i < last


def _fit_weights(contexts: pa.Table) -> dict[str, float]:
    """Fit logistic regression by accelerated gradient descent, with a stable step size per weight."""
    parsed = [json.loads(features) for features in contexts["features"].to_pylist()]
    rows = np.repeat(np.arange(len(parsed)), [len(features) for features in parsed])
    raw_names, values = zip(*(feature for features in parsed for feature in features))
    encoded, values = pa.array(raw_names).dictionary_encode(), np.array(values)
    names = encoded.dictionary.to_pylist()
    columns = encoded.indices.to_numpy()
    positives = contexts["within"].to_numpy()
    totals = contexts["seen"].to_numpy()

    def sum_by_feature(row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(columns, values * row_weights[rows])

    curvature = sum_by_feature(totals * np.bincount(rows, values)) / 4 + _PRIOR_STRENGTH
    priors = weights = lookahead = np.array([PRIORS.get(name, 0.0) for name in names])
    for step in range(_ITERATIONS):
        errors = (
            totals * sigmoid(np.bincount(rows, values * lookahead[columns])) - positives
        )
        updated = (
            lookahead
            - (sum_by_feature(errors) + _PRIOR_STRENGTH * (lookahead - priors))
            / curvature
        )
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return dict(zip(names, weights.tolist()))
