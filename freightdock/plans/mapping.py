"""Rules that map report fields to target table columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from freightdock.functions.literals import typed_literal
from freightdock.operators.charges import label_charge_types
from freightdock.schemas import TABLES, get_max_text_length
from freightdock.sources.tables import read_table

# The mapping is configuration used to build expressions, so a larger table indicates a mistake.
MAX_RULES = 10_000

# Wildcard source that selects every rule.
ALL_SOURCES = "</>"

# Values of ``version_role``.
VERSION_GROUP_ROLE = 1
VERSION_ROLE = 2

_NAME_COLUMNS = ("src_table", "src_field", "dst_table", "dst_field", "parent_table")


class MappingError(ValueError):
    """Raised when the mapping is invalid for the requested load."""


@dataclass(frozen=True)
class Rule:
    """One row of ``mapping_rules``."""

    rule_id: int
    src_table: str
    src_field: str
    dst_table: str
    dst_field: str
    parent_table: str = ""
    is_key: bool = False
    is_update: bool = False
    version_role: int | None = None
    charge_type_id: int | None = None


class RuleBook:
    """A collection of mapping rules, sorted by ``rule_id``."""

    def __init__(self, rules: Iterable[Rule]) -> None:
        self.rules = tuple(sorted(rules, key=lambda rule: rule.rule_id))

    @classmethod
    def from_table(cls, rules_df: DataFrame) -> RuleBook:
        columns = TABLES["mapping_rules"].names
        rows = _collect_rules(normalize_mapping(rules_df).select(columns))
        return cls(Rule(*row) for row in rows)

    @property
    def sources(self) -> list[str]:
        return list(dict.fromkeys(rule.src_table for rule in self.rules))

    def of(self, source: str) -> list[Rule]:
        return [rule for rule in self.rules if rule.src_table == source]

    def first_rules(self, source: str) -> dict[str, int]:
        """Map each required field of a source to the id of its first rule, in rule order."""
        first_rule_ids: dict[str, int] = {}
        for rule in self.of(source):
            first_rule_ids.setdefault(rule.src_field, rule.rule_id)
        return first_rule_ids

    def first_rules_of_row(self) -> Column:
        """Return ``first_rules`` for each row's ``src_table`` as a map, or null if it has no rules."""
        lookup = {source: self.first_rules(source) for source in self.sources}
        return typed_literal(lookup, "map<string, map<string, bigint>>")[
            F.col("src_table")
        ]

    def with_rule(
        self, src_table: str, src_field: str, dst_table: str, dst_field: str
    ) -> RuleBook:
        """Return a copy of the rule set with a new rule appended."""
        rule_id = max((rule.rule_id for rule in self.rules), default=0) + 1
        return RuleBook(
            [*self.rules, Rule(rule_id, src_table, src_field, dst_table, dst_field)]
        )

    def edited(
        self, src_table: str, edits: Mapping[str, Mapping[str, object]]
    ) -> RuleBook:
        """Return a copy with ``edits``, keyed by ``dst_field``, applied to one source's rules."""
        return RuleBook(
            (
                replace(rule, **edits.get(rule.dst_field, {}))
                if rule.src_table == src_table
                else rule
            )
            for rule in self.rules
        )


def read_rules(spark: SparkSession, data_dir: str) -> RuleBook:
    """Read the rules from the ``mapping_rules`` table in ``data_dir``."""
    return RuleBook.from_table(read_table(spark, data_dir, "mapping_rules"))


def header_aliases(renames_df: DataFrame) -> dict[str, dict[str, str]]:
    """Build ``ReportFormat.aliases`` from rows of ``src_table``, ``header_name`` and ``src_field``."""
    aliases: dict[str, dict[str, str]] = {}
    for row in _collect_rules(
        renames_df.select("src_table", "header_name", "src_field")
    ):
        aliases.setdefault(row.src_table, {})[row.header_name] = row.src_field
    return aliases


def normalize_mapping(rules_df: DataFrame) -> DataFrame:
    """Trim table and field names, and replace null names with empty strings."""
    return rules_df.withColumns(
        {name: F.expr(f"coalesce(trim({name}), '')") for name in _NAME_COLUMNS}
    )


def filter_by_source(df: DataFrame, source: str | None) -> DataFrame:
    """Return the rows of one source, or all rows if ``source`` is ``None`` or ``ALL_SOURCES``."""
    return (
        df if source in (None, ALL_SOURCES) else df.filter(F.col("src_table") == source)
    )


def rules_by_choice(rules_df: DataFrame) -> DataFrame:
    """Return the rules and rule count for each ``choice``: every source, plus ``ALL_SOURCES``."""
    choices = F.array_distinct(F.array("src_table", F.lit(ALL_SOURCES)))
    exploded_df = normalize_mapping(rules_df).select(
        F.explode(choices).alias("choice"),
        "rule_id",
        "src_field",
        "dst_table",
        "dst_field",
    )
    counts_df = exploded_df.groupBy("choice").agg(F.count("*").alias("rule_count"))
    return exploded_df.join(counts_df, "choice")


def resolve_rules(
    rules_df: DataFrame, schemas: Mapping[str, StructType], charge_types_df: DataFrame
) -> DataFrame:
    """Enrich each rule with its target type and length, parent id column and charge name.

    ``outcome`` is ``ok``, or ``unknown_table`` or ``unknown_column`` for a rule that loads nothing.
    """
    table_metadata = {
        table: {
            "id": schema[0].name,
            "columns": {
                column.name: {
                    "type": column.dataType.simpleString(),
                    "length": get_max_text_length(column),
                }
                for column in schema
            },
        }
        for table, schema in schemas.items()
    }
    metadata_schema = (
        "struct<id: string, columns: map<string, struct<type: string, length: int>>>"
    )
    catalog = typed_literal(table_metadata, f"map<string, {metadata_schema}>")
    table = catalog[F.col("dst_table")]
    column = table["columns"][F.col("dst_field")]
    outcome = (
        F.when(table.isNull(), "unknown_table")
        .when(column.isNull(), "unknown_column")
        .otherwise("ok")
    )
    return label_charge_types(normalize_mapping(rules_df), charge_types_df).select(
        "rule_id",
        *_NAME_COLUMNS,
        outcome.alias("outcome"),
        column["type"].alias("target_type"),
        column["length"].alias("max_length"),
        catalog[F.col("parent_table")]["id"].alias("parent_key"),
        "charge_name",
    )


def _collect_rules(rules: DataFrame) -> list[Row]:
    rows = rules.take(MAX_RULES + 1)
    if len(rows) > MAX_RULES:
        raise MappingError(f"there are more than {MAX_RULES} rules")
    return rows
