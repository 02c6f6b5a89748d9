"""Vectorised word and stem feature counts over Arrow batches of text."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from freightdock.llm.tasks import sizes_to_offsets, concat_ranges

# Word prefixes of these lengths serve as a language-independent approximation of stemming.
STEM_LENGTHS = (3, 4, 5, 7)


class FeatureCounts(NamedTuple):
    """Sparse counts: text ``rows[i]`` contains ``names[features[i]]`` ``counts[i]`` times."""

    rows: np.ndarray
    features: np.ndarray
    counts: np.ndarray
    names: pa.Array
    words_per_text: np.ndarray


def count_features(texts: pa.Array, names: pa.Array | None = None) -> FeatureCounts:
    """Count lowercased words and stems (as ``stem-``) per text, limited to ``names`` if given.

    String processing runs only once per distinct whitespace-delimited token.
    """
    tokens = pc.utf8_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    parent_ids, features = _extract_features(encoded.dictionary)
    names = pc.unique(features) if names is None else names
    feature_ids = pc.index_in(features, value_set=names).fill_null(-1).to_numpy()
    parent_ids = parent_ids[feature_ids >= 0]
    feature_ids = feature_ids[feature_ids >= 0]
    feature_ids = feature_ids[np.argsort(parent_ids, kind="stable")]

    token_ids = encoded.indices.to_numpy()
    token_rows = pc.list_parent_indices(tokens).to_numpy()
    features_per_token = np.bincount(parent_ids, minlength=len(encoded.dictionary))
    positions = concat_ranges(
        sizes_to_offsets(features_per_token)[token_ids], features_per_token[token_ids]
    )
    flat_indices = (
        np.repeat(token_rows, features_per_token[token_ids]) * len(names)
        + feature_ids[positions]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    is_word = pc.binary_length(encoded.dictionary).to_numpy()[token_ids] > 0
    words_per_text = np.bincount(token_rows[is_word], minlength=len(texts))
    return FeatureCounts(
        *np.divmod(flat_indices, max(len(names), 1)), counts, names, words_per_text
    )


def _extract_features(tokens: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return parallel arrays of source token indices and the features extracted from ``tokens``."""
    word_lists = pc.split_pattern_regex(pc.utf8_lower(tokens), r"[^\pL\pM\pN]+")
    words = word_lists.flatten()
    parent_ids = pc.list_parent_indices(word_lists).to_numpy()
    word_lengths = pc.utf8_length(words).to_numpy()
    feature_groups = [(parent_ids[word_lengths > 0], words.filter(word_lengths > 0))]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words.filter(word_lengths >= length), 0, length)
        feature_groups.append(
            (
                parent_ids[word_lengths >= length],
                pc.binary_join_element_wise(stems, "", "-"),
            )
        )
    parent_ids, features = zip(*feature_groups)
    return np.concatenate(parent_ids), pa.concat_arrays(features)
