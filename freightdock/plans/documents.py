"""Definitions of the four freight document types."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightdock.functions.keys import NaturalKey
from freightdock.operators.versions import is_void

STATE_COLUMN = "doc_state"


@dataclass(frozen=True)
class DocumentKind:
    """Target tables and voiding rules for a document type.

    ``key`` identifies stored documents in reports and audits; loads use the key from the mapping.
    If ``skips_voided`` is set, neither voided documents nor their child rows are inserted.
    """

    source: str
    table: str
    key: NaturalKey
    void_state: str
    skips_voided: bool = True
    child_table: str | None = None
    charge_table: str | None = None

    @property
    def tables(self) -> list[str]:
        """The tables written when loading this document type."""
        return [
            name for name in (self.table, self.child_table, self.charge_table) if name
        ]

    def is_void(self) -> Column:
        return is_void(STATE_COLUMN, self.void_state)

    def in_force(self, stored: DataFrame, *columns: str) -> DataFrame:
        """Return the id and ``columns`` of the active stored documents used in reports.

        Deduplicates rows with a complete key, keeping the lowest id, then drops voided documents.
        """
        id_column = stored.columns[0]
        fallback_key = F.when(~self.key.is_full(), F.col(id_column))
        return (
            self.key.attach(stored)
            .withColumn("_void", self.is_void())
            .groupBy(*self.key.names, fallback_key)
            .agg(
                F.min(id_column).alias(id_column),
                *(
                    F.min_by(name, id_column).alias(name)
                    for name in ("_void", *columns)
                ),
            )
            .filter("NOT _void")
            .select(id_column, *columns)
        )


_BY_NUMBER = NaturalKey(("doc_num",))

# The void state is the Russian word for "spoiled", in the grammatical gender each report uses.
WAYBILL = DocumentKind(
    "waybill",
    "waybills",
    NaturalKey(("doc_num", "dep_station")),
    "Испорчена",
    skips_voided=False,
    child_table="wagons",
)
STATEMENT = DocumentKind(
    "statement", "statements", _BY_NUMBER, "Испорчена", charge_table="statement_charges"
)
CARD = DocumentKind("card", "charge_cards", _BY_NUMBER, "Испорчена")
REQUEST = DocumentKind("request", "transport_requests", _BY_NUMBER, "Испорчен")

KINDS = {kind.source: kind for kind in (WAYBILL, STATEMENT, CARD, REQUEST)}
