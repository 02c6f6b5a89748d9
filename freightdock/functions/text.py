"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Quote a column name, as report headers can contain dots, spaces, brackets and semicolons."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def normalize_spaces(text: Column) -> Column:
    """Trim and collapse repeated spaces, returning null if the result is empty."""
    return F.nullif(F.regexp_replace(F.trim(text), " {2,}", " "), F.lit(""))
