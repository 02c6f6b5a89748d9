"""Deterministic row sampling and key generation that are stable across task retries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightdock.operators.skew import max_row_per_key

DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, hash: bigint>"


def uniform(salt: str, *values: Column | str) -> Column:
    """Hash the arguments to a deterministic pseudo-random number strictly between 0 and 1."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(salt), *values), 12) + 0.5) / 2.0**52


def sanitize_text(column_name: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column_name), F.lit("")).alias(column_name)


def document_key() -> Column:
    """Build a compact, null-safe join key from ``doc_id`` and a hash of ``text``."""
    # Matching the exact type of stored keys lets a join reuse an earlier shuffle on this key.
    return F.struct("doc_id", F.xxhash64("text")).cast(DOCUMENT_KEY_TYPE)


def sample_ids(df: DataFrame, id_column: str, limit: int) -> DataFrame:
    """Uniformly sample up to ``limit`` distinct ids from ``df``, or all if there are fewer."""
    ids = df.select(id_column).dropna()
    sample_hash = uniform("sample", id_column)
    # Pre-filter so the final task gets close to ``limit`` rows, however many tasks scan the input.
    fraction = (
        2
        * (limit + 50)
        / max(ids.agg(F.approx_count_distinct(id_column)).first()[0], 1)
    )
    return (
        ids.filter(sample_hash < fraction)
        .distinct()
        .orderBy(sample_hash, id_column)
        .limit(limit)
    )


def select_rows_by_ids(df: DataFrame, ids: DataFrame, id_column: str) -> DataFrame:
    """Return one row per id, broadcasting the small ``ids`` table to avoid shuffling other rows."""
    matched = df.join(F.broadcast(ids), id_column)
    return max_row_per_key(matched, [id_column], [F.xxhash64(*matched.columns)])


def bounded_sample(df: DataFrame, id_column: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows with distinct ids, for fitting a model."""
    return select_rows_by_ids(df, sample_ids(df, id_column, limit), id_column)
