"""Natural keys and their normalisation for comparison."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from freightdock.functions.text import quote


@dataclass(frozen=True)
class NaturalKey:
    """Columns that identify a document.

    In string columns, trailing spaces are ignored and blank values are treated as null. A key with
    a null component is incomplete (see ``is_full``) and never matches.
    """

    columns: tuple[str, ...]
    ignore_case: bool = False

    @property
    def names(self) -> list[str]:
        """Names of the normalised key columns added by ``attach``."""
        return [f"key_{column}" for column in self.columns]

    def attach(self, df: DataFrame) -> DataFrame:
        """Add normalised key columns that can be compared with plain equality."""
        schema = df.schema
        key_exprs = [self._comparable(schema[column]) for column in self.columns]
        return df.withColumns(dict(zip(self.names, key_exprs)))

    def is_full(self) -> Column:
        """Return a predicate that is true when all normalised key columns are non-null."""
        return F.expr(" AND ".join(f"{quote(name)} IS NOT NULL" for name in self.names))

    def as_text(self) -> Column:
        """Encode the normalised key as a collision-free string, or null if it is incomplete."""
        parts = (f"string({quote(name)})" for name in self.names)
        return F.expr(
            " || ".join(f"octet_length({part}) || ':' || {part}" for part in parts)
        )

    def shown(self) -> list[Column]:
        """Return the normalised key columns aliased to their original names."""
        return [
            F.col(name).alias(column) for name, column in zip(self.names, self.columns)
        ]

    def _comparable(self, field: StructField) -> Column:
        value = quote(field.name)
        if not isinstance(field.dataType, StringType):
            return F.col(value)
        if self.ignore_case:
            value = f"lower({value})"
        return F.expr(f"nullif(rtrim({value}), '')")
