"""Encode Arrow batches of text as token ids using a ``tokenizers`` file."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from freightdock.llm.tasks import sizes_to_offsets

ID_TYPE = np.dtype("<u4")

# Each worker caches the token ids of the first words it encodes, up to this size.
_MEMORY_BYTES = 24 << 20
_WORDS_PER_CALL = 512


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_VISIBLE_ASCII = _byte_mask(bytes(range(0x21, 0x7F)))
_LETTER = _byte_mask(bytes(byte for byte in range(128) if chr(byte).isalpha()))
# Every Unicode whitespace character starts with one of these bytes in UTF-8.
_MAY_START_SPACE = _byte_mask(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialized with the tasks so executors do not need the file."""

    definition: str

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Vocabulary:
        """Load the tokenizer file ``name`` from ``folder`` (default: ``$TOKENIZER_DIR``)."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )

    @property
    def size(self) -> int:
        """The maximum token id plus one."""
        return len(_get_encoder(self.definition).token_bytes)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all ``texts`` as a flat array, along with each text's offset.

        Null text is treated as empty. No special tokens are added except ``end_id``, if given.
        """
        ids, offsets = _get_encoder(self.definition).encode(texts.fill_null(""))
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class _Encoder:
    """Tokenizes each distinct word once, which is many times faster than tokenizing whole texts.

    This is exact for byte-level BPE with the standard split pattern, which never merges across the
    boundaries from ``_find_word_starts``. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocab = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self.token_bytes[list(vocab.values())] = [len(token) for token in vocab]
        self.by_word = _supports_per_word_encoding(json.loads(definition))
        self.known_words = self.known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self.by_word:
            encodings = self.tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            ids = [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
            return np.concatenate(ids), sizes_to_offsets(
                [len(text_ids) for text_ids in ids]
            )

        data, text_offsets = _to_buffers(texts.cast(pa.large_binary()))
        is_boundary = _find_word_starts(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, word_offsets = _to_buffers(self._ids_of(_from_buffers(data, boundaries)))
        offsets = word_offsets[np.searchsorted(boundaries, text_offsets)]
        return ids.view(ID_TYPE), offsets // ID_TYPE.itemsize

    def _ids_of(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        n_cached = len(self.known_words)
        dict_encoded = pa.concat_arrays([self.known_words, words]).dictionary_encode()
        distinct_words = dict_encoded.dictionary
        new_ids = (
            self._tokenize(distinct_words.slice(start, _WORDS_PER_CALL))
            for start in range(n_cached, len(distinct_words), _WORDS_PER_CALL)
        )
        ids = pa.concat_arrays([self.known_ids, *new_ids])
        if distinct_words.nbytes + ids.nbytes <= _MEMORY_BYTES:
            self.known_words, self.known_ids = distinct_words, ids
        return ids.take(dict_encoded.indices[n_cached:])

    def _tokenize(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Tokenize words in one call, then split the ids by word using each token's byte length."""
        texts = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        (encoding,) = self.tokenizer.encode_batch_fast(
            [texts], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        boundaries = np.searchsorted(
            sizes_to_offsets(self.token_bytes[ids]), _to_buffers(words)[1]
        )
        return _from_buffers(ids, boundaries * ID_TYPE.itemsize)


_get_encoder = lru_cache(maxsize=1)(_Encoder)


def _supports_per_word_encoding(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition["model"].get("continuing_subword_prefix")
        and not definition["model"].get("end_of_word_suffix")
        and all(
            token["content"].isascii()
            and set(token["content"]).isdisjoint(" \n.,")
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition.get("added_tokens", ())
        )
    )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Mark the UTF-8 byte positions where the split pattern splits regardless of wider context.

    These boundaries fall before a space that precedes a word, before a newline that follows one,
    and before a full stop or comma that follows a letter.
    """
    is_start = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_start[spaces] = ~_MAY_START_SPACE[data[spaces + 1]]
    newlines = np.flatnonzero(data == ord("\n"))
    is_start[newlines] = _VISIBLE_ASCII[data[newlines - 1]]
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_start[punctuation] = _LETTER[data[punctuation - 1]]
    return is_start


def _to_buffers(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the values' bytes, along with their zero-based offsets."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
