"""Built-in load specs for the two staging tables, whose column names match their target columns."""

from __future__ import annotations

from dataclasses import replace

from freightdock.operators.conversion import Field
from freightdock.plans.documents import STATEMENT, WAYBILL, DocumentKind
from freightdock.plans.mapping import VERSION_GROUP_ROLE, VERSION_ROLE, Rule
from freightdock.plans.spec import ALL_LINES, LoadOptions, LoadSpec, RowOrder
from freightdock.schemas import (
    DOUBLE,
    FEE_CELLS,
    STATEMENT_CELLS,
    WAGON_CELLS,
    WAYBILL_CELLS,
)

# Columns of a stored waybill that a later report may update.
WAYBILL_UPDATE_COLUMNS = (
    "doc_state",
    "accepted_at",
    "arrived_at",
    "released_at",
    "dest_tariff",
)

_KEY_CELLS = ("doc_num", "dep_station", "wagon_num")
_VERSION_ROLES = {"doc_num": VERSION_GROUP_ROLE, "issued_at": VERSION_ROLE}


def staged_waybill_spec(
    order: RowOrder = ALL_LINES, options: LoadOptions = LoadOptions()
) -> LoadSpec:
    """Build the ``staged_waybills`` spec, keyed by number and station and versioned by issue time."""
    targets = {column: ("waybills", column) for column in WAYBILL_CELLS}
    targets |= {column: ("wagons", column) for column in WAGON_CELLS}
    return _build_spec(WAYBILL, targets, order, options)


def staged_statement_spec() -> LoadSpec:
    """Build the spec for staged statements.

    Fees are parsed and validated but not loaded, because only a mapping can assign charge types.
    """
    targets = {
        column: ("statements", column) for column in (*STATEMENT_CELLS, "doc_state")
    }
    spec = _build_spec(STATEMENT, targets, ALL_LINES, LoadOptions())
    first_fee_rule_id = len(targets) + 1
    fee_fields = tuple(
        Field(rule_id, source=column, name=column, column="amount", data_type=DOUBLE)
        for rule_id, column in enumerate(FEE_CELLS, first_fee_rule_id)
    )
    return replace(spec, charge_fields=fee_fields)


def _build_spec(
    kind: DocumentKind,
    targets: dict[str, tuple[str, str]],
    order: RowOrder,
    options: LoadOptions,
) -> LoadSpec:
    rules = [
        Rule(
            rule_id,
            kind.source,
            column,
            *target,
            is_key=column in _KEY_CELLS,
            is_update=column in WAYBILL_UPDATE_COLUMNS,
            version_role=_VERSION_ROLES.get(column),
        )
        for rule_id, (column, target) in enumerate(targets.items(), 1)
    ]
    return LoadSpec.from_rules(kind, rules, order, options)
