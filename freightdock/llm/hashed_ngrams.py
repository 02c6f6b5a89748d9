"""Encode texts as sparse vectors of hashed word n-grams, one Arrow batch at a time.

Features come from both lower-cased words and word shapes. ``Hello,`` has the shape ``Aa,`` and
``BUY!!`` the shape ``A!!``, while a word that repeats the previous one gets a special repeat
marker. Shapes let a model recognise all-caps text, lists and keyword spam even in unseen words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

# Each run of matching characters collapses to a single character in the word shape.
_SHAPES = {r"[\p{Ll}\p{Lo}\p{Lm}\pM]+": "a", r"[\p{Lu}\p{Lt}]+": "A", r"\pN+": "0"}
_REPEAT_HASH = np.uint64(xxh64_intdigest(b" "))
# Odd multiplier for Fibonacci hashing, which mixes every input bit into the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SparseRows(NamedTuple):
    """Sparse COO matrix sorted by row: text ``rows[i]`` has ``values[i]`` in ``buckets[i]``."""

    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class NgramHasher:
    """Hashes n-grams of one to ``order`` words into ``2 ** bits`` buckets."""

    order: int = 2
    bits: int = 18

    def __post_init__(self) -> None:
        if self.order < 1 or not 1 <= self.bits <= 24:
            raise ValueError("order must be positive and bits between 1 and 24")

    @property
    def size(self) -> int:
        return 1 << self.bits

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Return the square root of each bucket's relative n-gram frequency per text.

        Every text with at least one word therefore has unit L2 norm, regardless of its length.
        """
        tokens = pc.utf8_split_whitespace(texts)
        is_word = pc.not_equal(tokens.flatten(), "")
        row_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        hash_arrays = _word_and_shape_hashes(tokens.flatten().filter(is_word))
        flat_indices = np.concatenate(
            [
                indices
                for hashes in hash_arrays
                for indices in self._cells(row_indices, hashes)
            ]
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        rows = flat_indices >> self.bits
        frequencies = counts / np.bincount(rows, counts)[rows]
        return SparseRows(rows, flat_indices & (self.size - 1), np.sqrt(frequencies))

    def _cells(
        self, row_indices: np.ndarray, word_hashes: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield packed (row, bucket) indices per n-gram length, skipping n-grams that span texts."""
        ngram_hashes = np.zeros(len(word_hashes) + 1, np.uint64)
        for offset in range(self.order):
            ngram_hashes = (ngram_hashes[:-1] ^ word_hashes[offset:]) * _HASH_MULTIPLIER
            start_rows = row_indices[: len(ngram_hashes)]
            buckets = (ngram_hashes >> np.uint64(64 - self.bits)).view(np.int64)
            yield (start_rows << self.bits | buckets)[
                start_rows == row_indices[offset:]
            ]


def _word_and_shape_hashes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word and its shape. String operations run once per distinct word."""
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary
    codes = encoded.indices.to_numpy()
    word_hashes = _hash_words(pc.utf8_lower(distinct_words))[codes]
    shape_hashes = _shape_hashes(distinct_words)[codes]
    shape_hashes[1:][word_hashes[1:] == word_hashes[:-1]] = _REPEAT_HASH
    return word_hashes, ~shape_hashes


def _shape_hashes(words: pa.Array) -> np.ndarray:
    is_lower_alpha = pc.and_(pc.utf8_is_alpha(words), pc.utf8_is_lower(words)).to_numpy(
        False
    )
    shapes = words.filter(~is_lower_alpha)
    for pattern, replacement in _SHAPES.items():
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    hashes = np.full(len(words), xxh64_intdigest(b"a"), np.uint64)
    hashes[~is_lower_alpha] = _hash_words(shapes)
    return hashes


def _hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh64_intdigest, encoded), np.uint64, len(words))
