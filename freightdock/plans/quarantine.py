"""Warehouse tables and metadata needed to correct and reload any load's quarantined rows."""

from __future__ import annotations

from dataclasses import dataclass

from freightdock.plans.spec import RowOrder
from freightdock.sources.warehouse import Warehouse

# Hidden column identifying the load that applied a version.
LOAD_NUMBER = "_load_number"


def quarantine_table(source: str) -> str:
    """Return the name of the table holding a source's quarantined rows."""
    return f"quarantine_{source}"


def pending_rows_table(source: str) -> str:
    """Return the name of the table retaining all of a load's converted rows while any are quarantined."""
    return f"waiting_rows_{source}"


def repaired_rows_table(source: str) -> str:
    """Return the name of the table of corrected, converted rows that supersede pending rows."""
    return f"repaired_rows_{source}"


def applied_versions_table(source: str) -> str:
    """Return the name of the table of versions applied by updates while an earlier load was pending.

    Stored documents do not record these versions unless the version is an update column.
    """
    return f"applied_versions_{source}"


@dataclass(frozen=True)
class PendingLoad:
    """A load with quarantined rows, and the folders holding its quarantined and converted rows.

    Later loads have a higher ``number``. Imports store converted rows in ``hidden`` columns next to
    the staged data. Converted rows are never rewritten; corrections in ``repairs_folder`` supersede
    the corresponding rows instead.
    """

    source: str
    run_name: str
    number: int
    rows_folder: str
    hidden: bool
    quarantine_folder: str
    place: list[str]
    report: str | None
    repairs_folder: str | None = None

    @property
    def fact(self) -> str:
        return f"{_fact_prefix(self.source)}{self.run_name}"

    @property
    def order(self) -> RowOrder:
        return RowOrder(tuple(self.place), self.report)


def list_pending_loads(warehouse: Warehouse, source: str) -> list[PendingLoad]:
    """Return a source's loads that have quarantined rows, oldest first."""
    entries = (
        entry
        for key, entry in warehouse.facts.items()
        if key.startswith(_fact_prefix(source))
    )
    return sorted(
        (PendingLoad(**entry) for entry in entries), key=lambda load: load.number
    )


def _fact_prefix(source: str) -> str:
    return f"quarantine of {source} in "
