"""Helpers for generating synthetic test data."""

import random

from pyspark.sql import functions as F

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "key row node root part parts lane draw count copies rate ids start length offset sha1 "
    "digest least doc_row n_tokens _best"
).split()

_WORDS = [
    a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("", "n", "ra", "sto")
]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(rng.choices(_WORDS, k=num_words))


def with_clashing_columns(df):
    return df.withColumns({name: F.lit(name) for name in [*CLASHING_COLUMNS, "a.b c"]})


def make_documents_df(spark, rows):
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(2)
    return with_clashing_columns(docs_df.checkpoint())
