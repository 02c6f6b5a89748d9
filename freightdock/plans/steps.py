"""Load steps implemented as DataFrame transformations.

Each step takes the output of ``convert``; insert steps also take its ``latest_versions``. Rows are
deduplicated to one per document or child before being joined with versions and target tables, so a
document with millions of lines is never shuffled in full.

A backlog of reports is processed without a loop. A sequential import would insert each document or
child from the first report with an eligible row, and take the update columns from the last report.
Both results are computed by aggregating over all reports at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from freightdock.functions.text import quote, sql_string
from freightdock.operators.charges import (
    AMOUNT,
    CHARGE_TYPE,
    new_charges,
    unpivot_charges,
)
from freightdock.operators.conversion import Field
from freightdock.operators.ids import assign_ids
from freightdock.operators.matching import (
    attach_parent_key,
    conform_to_schema,
    join_on_natural_key,
    find_new_children,
    new_rows,
)
from freightdock.operators.skew import max_row_per_key
from freightdock.plans.rows import (
    match_and_rank_columns,
    keep_latest,
    version_columns,
    version_group_columns,
)
from freightdock.plans.spec import LoadSpec, deduplicate_names
from freightdock.sources.layout import PARENT_PERIOD

INSERT_STEP = 1
UPDATE_STEP = 2
CHILD_STEP = 3

# Hidden metadata columns in a step's output. ORIGIN identifies the source staged row. Updates also
# include the incoming key and version, the previous values and a flag for whether any changed.
ORIGIN = "_origin"
KEY = "_key"
VERSION_COLUMN = "_version"
BEFORE_COLUMN = "_before"
CHANGED_COLUMN = "_changed"

Versions = DataFrame | None


def get_validated_fields_by_step(spec: LoadSpec) -> dict[int, list[Field]]:
    """Map each step to the fields whose invalid values fail it in a strict load."""
    key_and_version_fields = spec.key_fields + spec.group_fields + spec.version_fields
    return {
        INSERT_STEP: list(spec.parent_fields),
        UPDATE_STEP: spec.key_fields + spec.update_fields,
        CHILD_STEP: [*key_and_version_fields, *spec.child_fields, *spec.fee_fields],
    }


def build_document_inserts(
    rows: DataFrame, latest: Versions, target: DataFrame, spec: LoadSpec
) -> DataFrame:
    """Return the documents to insert: the last candidate row for each key not in the target.

    A candidate must be valid, live and at its report's latest version. If the latest version is
    voided, the document is skipped with no fallback to an older version.
    """
    columns = [field.name for field in spec.parent_fields]
    selected_df = select_latest_rows(
        _candidates(rows, spec, columns), latest, spec, spec.key.names
    )
    return new_rows(selected_df, target, spec.key).select(
        *map(quote, columns), _origin(spec)
    )


def get_recency_columns(spec: LoadSpec) -> list[str]:
    """Return the columns that sort a document's rows from oldest to newest."""
    return deduplicate_names(
        [*spec.order.reports, *version_columns(spec), *spec.order.columns]
    )


def build_version_column(spec: LoadSpec) -> Column:
    """Build a version struct for converted or stored rows; constant if there are no version fields."""
    columns = [quote(field.column) for field in spec.version_fields]
    return F.struct(*columns or [F.lit(0).alias("none")])


def find_updates(
    rows: DataFrame, target: DataFrame, spec: LoadSpec, *keep: str
) -> DataFrame:
    """Return the id, ``keep`` columns and new update values for each matched target document.

    The latest valid row per key is used even if it is voided, blank or older than the stored
    version. This is how a stored document becomes voided. No other target columns are read.
    """
    update_cols = [quote(field.column) for field in spec.update_fields]
    values_sql = f"struct({', '.join(update_cols)})"
    rank_cols = deduplicate_names([*spec.key.names, *get_recency_columns(spec)])
    payload_cols = (
        F.expr(values_sql).alias("_after"),
        build_version_column(spec).alias(VERSION_COLUMN),
    )
    valid_df = rows.filter("is_sound").select(*map(quote, rank_cols), *payload_cols)
    deduplicated_df = max_row_per_key(
        valid_df, spec.key.names, get_recency_columns(spec)
    )
    key = F.struct(*spec.key.names).alias(KEY)
    source_df = deduplicated_df.select(
        *spec.key.names, key, VERSION_COLUMN, "_after", _origin(spec)
    )
    return join_on_natural_key(target, source_df, spec.key).selectExpr(
        quote(target.columns[0]),
        *(f"_after.{name}" for name in update_cols),
        f"{values_sql} AS {BEFORE_COLUMN}",
        f"NOT ({values_sql} <=> _after) AS {CHANGED_COLUMN}",
        *(ORIGIN, KEY, VERSION_COLUMN),
        *keep,
    )


def changed_columns(spec: LoadSpec) -> Column:
    """Build an array of changed column names per ``find_updates`` row, ignoring trailing spaces."""

    def name_if_changed(field: Field) -> str:
        old = f"{BEFORE_COLUMN}.{quote(field.column)}"
        new = quote(field.column)
        is_unchanged = (
            f"rtrim({old}) <=> rtrim({new})" if field.is_text else f"{old} <=> {new}"
        )
        return f"if({is_unchanged}, NULL, {sql_string(field.column)})"

    return F.expr(
        f"array_compact(array({', '.join(map(name_if_changed, spec.update_fields))}))"
    )


def apply_updates(target: DataFrame, updates: DataFrame, spec: LoadSpec) -> DataFrame:
    """Return ``target`` with the changes from ``find_updates`` applied."""
    id_col = target.columns[0]
    update_cols = [field.column for field in spec.update_fields]
    changes_df = updates.filter(CHANGED_COLUMN).select(
        id_col, F.struct(*map(quote, update_cols)).alias("_after")
    )

    def build_column_expr(name: str) -> str:
        col = quote(name)
        return (
            f"if(_after IS NULL, {col}, _after.{col}) AS {col}"
            if name in update_cols
            else col
        )

    return target.join(changes_df, id_col, "left").selectExpr(
        *map(build_column_expr, target.columns)
    )


def build_dependent_inserts(
    rows: DataFrame,
    latest: Versions,
    parents: DataFrame,
    existing_df: DataFrame,
    spec: LoadSpec,
) -> DataFrame:
    """Return the child rows or charges to insert, depending on the document kind."""
    insert_fn = insert_children if spec.child_fields else insert_charges
    return insert_fn(rows, latest, parents, existing_df, spec)


def insert_children(
    rows: DataFrame,
    latest: Versions,
    parents: DataFrame,
    children: DataFrame,
    spec: LoadSpec,
) -> DataFrame:
    """Return the latest-version child rows that have a stored parent but are not yet stored."""
    parent_id = parents.columns[0]
    inherited_cols = _get_inherited_columns(parents)
    matched_df = attach_parent_key(
        select_candidate_children(rows, latest, spec), parents, spec.key, inherited_cols
    )
    value_cols = (
        F.col(quote(field.name)).alias(field.column) for field in spec.child_fields
    )
    candidates_df = matched_df.select(
        parent_id, *value_cols, _origin(spec, parent_id), *inherited_cols
    )
    return find_new_children(candidates_df, children, parent_id, spec.child_key)


def select_candidate_children(
    rows: DataFrame, latest: Versions, spec: LoadSpec
) -> DataFrame:
    """Select each document's children from its candidate rows, keeping the last duplicate."""
    child_key = spec.reported_child_key
    child_cols = [field.name for field in spec.child_fields]
    candidates_df = child_key.attach(_candidates(rows, spec, child_cols))
    if spec.options.duplicates == "merge":
        candidates_df = candidates_df.filter(child_key.is_full())
    return select_latest_rows(
        candidates_df, latest, spec, [*spec.key.names, *child_key.names]
    )


def insert_charges(
    rows: DataFrame,
    latest: Versions,
    parents: DataFrame,
    charges: DataFrame,
    spec: LoadSpec,
) -> DataFrame:
    """Return the charges to insert: one per stored parent and charge type with no amount yet.

    If several fee columns share a type, the first rule with an amount takes precedence, and
    remaining ties go to the last row.
    """
    parent_id = parents.columns[0]
    inherited_cols = _get_inherited_columns(parents)
    fee_cols = [field.name for field in spec.fee_fields]
    candidates_df = _candidates(rows, spec, fee_cols)
    id_cols = [name for name in candidates_df.columns if name not in fee_cols]
    unpivoted_df = unpivot_charges(candidates_df, id_cols, spec.fee_fields)
    dedup_keys = [*spec.key.names, CHARGE_TYPE]
    selected_df = select_latest_rows(
        unpivoted_df, latest, spec, dedup_keys, prefer=[_invert_sort_order("rule_id")]
    )
    inserts_df = new_charges(
        attach_parent_key(selected_df, parents, spec.key, inherited_cols),
        charges,
        parent_id,
    )
    origin = _origin(spec, "rule_id", parent_id)
    return inserts_df.select(parent_id, CHARGE_TYPE, AMOUNT, origin, *inherited_cols)


def conform_with_new_ids(new: DataFrame, schema: StructType, max_id: int) -> DataFrame:
    """Assign ids to new rows and conform them to ``schema``, filling unmapped columns with null."""
    with_ids_df = assign_ids(new, schema[0].name, [ORIGIN], max_id)
    return conform_to_schema(
        with_ids_df, schema, [ORIGIN, *_get_inherited_columns(new)]
    )


def select_latest_rows(
    candidates_df: DataFrame,
    latest: Versions,
    spec: LoadSpec,
    dedup_keys: Sequence[str],
    prefer: Sequence[Column] = (),
) -> DataFrame:
    """Select the last latest-version row per ``dedup_keys`` from the first report that has one.

    ``prefer`` breaks ties before line order does. If any row for a key has the latest version, its
    newest row does too, so only that row needs to be compared with the report's versions.
    """
    if spec.options.duplicates == "keep":
        return keep_latest(candidates_df, spec, latest)
    group_cols = version_group_columns(spec)
    version_cols = version_columns(spec) if spec.group_fields else []
    tiebreakers = [*prefer, *spec.order.columns]
    deduplicated_df = max_row_per_key(
        candidates_df,
        deduplicate_names([*group_cols, *dedup_keys]),
        [*version_cols, *tiebreakers],
    )
    current_df = keep_latest(deduplicated_df, spec, latest)
    if set(group_cols) <= set(dedup_keys):
        return current_df
    return max_row_per_key(
        current_df,
        dedup_keys,
        [*map(_invert_sort_order, spec.order.reports), *tiebreakers],
    )


def _candidates(
    rows: DataFrame, spec: LoadSpec, value_cols: Sequence[str]
) -> DataFrame:
    columns = deduplicate_names([*match_and_rank_columns(spec), *value_cols])
    return rows.filter("is_sound AND is_live").selectExpr(*map(quote, columns))


def _get_inherited_columns(rows: DataFrame) -> list[str]:
    """Return the columns children inherit so they are partitioned by their parent's month."""
    return [name for name in rows.columns if name == PARENT_PERIOD]


def _origin(spec: LoadSpec, *more: str) -> Column:
    """Build the lineage struct; ``more`` distinguishes rows derived from the same staged row."""
    return F.struct(*spec.order.origin, *more).alias(ORIGIN)


def _invert_sort_order(integer_column: str) -> Column:
    """Reverse an integer sort order with bitwise NOT, which unlike negation cannot overflow."""
    return F.bitwise_not(integer_column)
