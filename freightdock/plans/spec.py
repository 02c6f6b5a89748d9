"""Load specifications derived from the mapping rules and target table schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import count
from typing import Literal

from pyspark.sql.types import StructField, StructType

from freightdock.functions.keys import NaturalKey
from freightdock.operators.conversion import Field
from freightdock.plans.documents import STATE_COLUMN, DocumentKind
from freightdock.plans.mapping import (
    VERSION_GROUP_ROLE,
    VERSION_ROLE,
    MappingError,
    Rule,
)
from freightdock.schemas import STORED_TABLES, get_max_text_length

OPTION_CHOICES = {
    "on_error": ("reject", "fail"),
    "version_order": ("typed", "text"),
    "duplicates": ("merge", "keep"),
}


@dataclass(frozen=True)
class LoadOptions:
    """Options that affect the result of a load.

    on_error
        ``reject`` quarantines rows with an invalid value and loads the rest. With ``fail``, one
        invalid value fails every step that uses its column, and the other steps still run.
    version_order
        ``typed`` compares parsed versions. ``text`` compares raw strings, so ``31.01.2024`` sorts
        after ``01.02.2024``; it exists to reproduce tables that were loaded that way.
    duplicates
        ``merge`` deduplicates to one row per key. ``keep`` stores every tied row as a separate
        document, and therefore also accepts rows with an incomplete key.
    ignore_case
        Whether text keys and states are compared case-insensitively.
    day_first
        Whether dot-separated dates start with the day rather than the month.
    """

    on_error: Literal["reject", "fail"] = "reject"
    version_order: Literal["typed", "text"] = "typed"
    duplicates: Literal["merge", "keep"] = "merge"
    ignore_case: bool = False
    day_first: bool = True

    def __post_init__(self) -> None:
        for name, allowed in OPTION_CHOICES.items():
            if getattr(self, name) not in allowed:
                raise ValueError(f"{name} must be one of {', '.join(allowed)}")


# Reproduces legacy loads, which compared versions as text and did not deduplicate tied rows.
LEGACY_OPTIONS = LoadOptions(version_order="text", duplicates="keep")


@dataclass(frozen=True)
class RowOrder:
    """Defines how staged rows are ordered and grouped into reports.

    ``columns`` identify a row and define the line order. Without ``report``, all rows belong to one
    report. With it, each value of that integer column is a separate report, and the load is
    equivalent to importing the reports sequentially in ascending order.
    """

    columns: tuple[str, ...]
    report: str | None = None

    @property
    def reports(self) -> list[str]:
        return [self.report] if self.report else []

    @property
    def origin(self) -> list[str]:
        """The lineage columns that identify a row's source."""
        return deduplicate_names([*self.reports, *self.columns])


ALL_LINES = RowOrder(("line_id",))
BATCH_BY_BATCH = RowOrder(("line_id",), report="batch_id")
ALL_FILES = RowOrder(("file_id", "line_no"))
FILE_BY_FILE = RowOrder(("file_id", "line_no"), report="file_id")


@dataclass(frozen=True)
class LoadSpec:
    """The mapped fields of one source, grouped by target table."""

    kind: DocumentKind
    parent_fields: tuple[Field, ...]
    child_fields: tuple[Field, ...] = ()
    charge_fields: tuple[Field, ...] = ()
    ignored_rules: tuple[Rule, ...] = ()
    required_columns: tuple[str, ...] = ()
    order: RowOrder = ALL_LINES
    options: LoadOptions = LoadOptions()

    @classmethod
    def from_rules(
        cls,
        kind: DocumentKind,
        rules: Sequence[Rule],
        order: RowOrder = ALL_LINES,
        options: LoadOptions = LoadOptions(),
        schemas: Mapping[str, StructType] = STORED_TABLES,
    ) -> LoadSpec:
        """Build a spec from one source's mapping rules, given in rule order.

        Rules with an unknown target are skipped and listed in ``ignored_rules``. If several rules
        share a target, only the first is used, unless they are fee rules.
        """
        sources = staging_columns(
            [rule.src_field for rule in rules], reserved=order.origin
        )
        fields: dict[str, dict[str, Field]] = {table: {} for table in kind.tables}
        ignored = []
        for rule in rules:
            if rule.dst_table in fields and rule.dst_field in _loadable_columns(
                kind, rule, schemas
            ):
                target = schemas[rule.dst_table][rule.dst_field]
                field = _build_field(kind, rule, sources[rule.src_field], target)
                fields[rule.dst_table].setdefault(field.name, field)
            else:
                ignored.append(rule)

        parent, child, charge = (
            tuple(fields.get(table, {}).values())
            for table in (kind.table, kind.child_table, kind.charge_table)
        )
        required_columns = tuple(sources.values())
        spec = cls(
            kind,
            parent,
            child,
            charge,
            tuple(ignored),
            required_columns,
            order,
            options,
        )
        if not spec.key.columns:
            raise MappingError(f"no rule gives {kind.table} a key")
        if child and not spec.child_key.columns:
            raise MappingError(f"no rule gives {kind.child_table} a key")
        return spec

    @property
    def fields(self) -> tuple[Field, ...]:
        return self.parent_fields + self.child_fields + self.charge_fields

    @property
    def key_fields(self) -> list[Field]:
        return [field for field in self.parent_fields if field.is_key]

    @property
    def key(self) -> NaturalKey:
        columns = tuple(field.column for field in self.key_fields)
        return NaturalKey(columns, self.options.ignore_case)

    @property
    def child_key(self) -> NaturalKey:
        columns = tuple(field.column for field in self.child_fields if field.is_key)
        return NaturalKey(columns, self.options.ignore_case)

    @property
    def reported_child_key(self) -> NaturalKey:
        """The child key, using the column names of the converted rows."""
        names = tuple(field.name for field in self.child_fields if field.is_key)
        return NaturalKey(names, self.options.ignore_case)

    @property
    def version_group(self) -> NaturalKey:
        columns = tuple(field.column for field in self.group_fields)
        return NaturalKey(columns, self.options.ignore_case)

    @property
    def update_fields(self) -> list[Field]:
        return [field for field in self.parent_fields if field.is_update]

    @property
    def version_fields(self) -> list[Field]:
        return [
            field for field in self.parent_fields if field.version_role == VERSION_ROLE
        ]

    @property
    def group_fields(self) -> list[Field]:
        """The fields to group by when comparing versions; empty if there are no version fields."""
        fields = [
            field
            for field in self.parent_fields
            if field.version_role == VERSION_GROUP_ROLE
        ]
        return fields if self.version_fields else []

    @property
    def compared_columns(self) -> list[str]:
        """The columns that load steps read from a stored document, other than its id."""
        fields = self.key_fields + self.version_fields + self.update_fields
        return deduplicate_names([field.column for field in fields])

    @property
    def fee_fields(self) -> list[Field]:
        return [
            field for field in self.charge_fields if field.charge_type_id is not None
        ]

    @property
    def has_children(self) -> bool:
        """Whether any rule maps to wagons or charges."""
        return bool(self.child_fields or self.fee_fields)

    @property
    def state_field(self) -> Field | None:
        return next(
            (field for field in self.parent_fields if field.column == STATE_COLUMN),
            None,
        )

    def reading_only(self, *sources: str) -> LoadSpec:
        """Return a copy that maps only the key, version and ``sources`` staging columns."""
        required_fields = self.key_fields + self.group_fields + self.version_fields
        source_columns = deduplicate_names(
            [*(field.source for field in required_fields), *sources]
        )

        def filter_fields(fields: tuple[Field, ...]) -> tuple[Field, ...]:
            return tuple(field for field in fields if field.source in source_columns)

        return replace(
            self,
            parent_fields=filter_fields(self.parent_fields),
            child_fields=filter_fields(self.child_fields),
            charge_fields=filter_fields(self.charge_fields),
            required_columns=tuple(source_columns),
        )

    def updating_only(self, column: str) -> LoadSpec:
        """Return a copy with ``column`` as its only update column."""
        fields = (
            replace(field, is_update=field.column == column)
            for field in self.parent_fields
        )
        return replace(self, parent_fields=tuple(fields))

    def check_columns(self, staged_columns: Sequence[str]) -> None:
        """Raise ``MappingError`` if an ordering or mapped column is missing from the staged rows."""
        required = [*self.order.origin, *self.required_columns]
        if missing := [name for name in required if name not in staged_columns]:
            raise MappingError(
                f"the staged {self.kind.source} rows lack: {', '.join(missing)}"
            )


def deduplicate_names(names: Sequence[str]) -> list[str]:
    """Remove duplicate names, preserving order."""
    return list(dict.fromkeys(names))


def staging_columns(
    field_names: Sequence[str], reserved: Sequence[str]
) -> dict[str, str]:
    """Map each report field to a unique staging column name that is safe to use in Spark.

    Leading underscores are stripped, and case-insensitive collisions get a numeric suffix.
    """
    used_names = {name.lower() for name in reserved}
    columns = {}
    for name in deduplicate_names(field_names):
        column = base = name.lstrip("_") or "Column"
        suffixes = count(1)
        while column.lower() in used_names:
            column = f"{base}_{next(suffixes)}"
        used_names.add(column.lower())
        columns[name] = column
    return columns


def _loadable_columns(
    kind: DocumentKind, rule: Rule, schemas: Mapping[str, StructType]
) -> set[str]:
    """Return the columns of the rule's target table, excluding its own id and the parent id."""
    return set(schemas[rule.dst_table].names[1:]) - {schemas[kind.table][0].name}


def _build_field(
    kind: DocumentKind, rule: Rule, source: str, target: StructField
) -> Field:
    if rule.dst_table == kind.table:
        name = rule.dst_field
    elif rule.dst_table == kind.charge_table and rule.charge_type_id is not None:
        name = f"fee_{rule.rule_id}"
    else:
        name = f"child_{rule.dst_field}"
    return Field(
        rule_id=rule.rule_id,
        source=source,
        name=name,
        column=target.name,
        data_type=target.dataType,
        max_length=get_max_text_length(target),
        is_key=rule.is_key,
        is_update=rule.is_update,
        version_role=rule.version_role,
        charge_type_id=rule.charge_type_id,
    )
