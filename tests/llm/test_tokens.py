"""Test that word-by-word encoding produces the same token IDs as tokenizing whole texts."""

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from freightdock.llm import tokens

EDGE_CASE_STRINGS = [
    *" \n\t\r.,'\x1c\x85\xa0 　﻿aZ9é🦔",
    "'s",
    "'re",
    "  ",
    "<|endoftext|>",
]
TEXTS = (
    st.none() | st.text() | st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join)
)


def encode_to_lists(vocabulary, texts, end_id=0):
    ids, offsets = vocabulary.encode(
        pa.array(["skipped", *texts], pa.string())[1:], end_id
    )
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_encode_matches_tokenizer_for_arbitrary_text(vocabulary, ids_of, texts):
    assert encode_to_lists(vocabulary, texts) == [ids_of(text) for text in texts]


def test_encodes_words_when_cache_is_full(vocabulary, ids_of, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 0)
    text = " ".join(f"w{i}" for i in range(2000))
    assert encode_to_lists(vocabulary, [text, text]) == [ids_of(text)] * 2


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    vocabulary = tokens.Vocabulary.load("word_bpe_49k.json")
    texts = ["Hello,  World.\nAgain", ""]
    expected = Tokenizer.from_str(vocabulary.definition).encode_batch(
        texts, add_special_tokens=False
    )
    assert encode_to_lists(vocabulary, texts, None) == [
        encoding.ids for encoding in expected
    ]
