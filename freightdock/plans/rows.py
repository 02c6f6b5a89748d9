"""Convert staged text into the typed, validated rows used by every load step and audit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from freightdock.functions.text import quote, sql_string
from freightdock.operators.charges import drop_zero_charges
from freightdock.operators.conversion import Field, apply_mapping, cell_column
from freightdock.operators.versions import is_live, latest_version, max_version
from freightdock.plans.spec import LoadSpec, deduplicate_names

# Reason codes for quarantined rows.
BAD_VALUE = "bad_value"
BLANK_KEY = "blank_key"

_QUARANTINE_CONDITION = "has_bad_cell OR lacks_key OR lacks_child_key"
_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def convert(staged: DataFrame, spec: LoadSpec, *keep: str) -> DataFrame:
    """Cast and validate staged rows, returning one output row per input row.

    The result contains the origin columns, the ``keep`` columns, the typed fields, the join key,
    the columns listed by ``version_group_columns`` and ``version_columns``, and:

    is_sound
        Whether the row is valid for loading: its key is complete and it has no invalid values.
        The load options can disable either check.
    is_live
        Whether the row's state makes it eligible for insertion.
    offending_row
        The staged row as JSON if it should be quarantined, otherwise null.
    """
    converted_df, columns = _convert_rows(staged, spec, keep)
    return converted_df.selectExpr(*map(quote, columns))


def with_hidden_conversion(staged: DataFrame, spec: LoadSpec) -> DataFrame:
    """Add the ``convert`` columns to staged rows with a ``_`` prefix, so one write stores both."""
    converted_df, columns = _convert_rows(staged, spec, ())
    hidden_exprs = (f"{quote(name)} AS {quote(f'_{name}')}" for name in columns)
    return converted_df.selectExpr(*_staged_column_exprs(staged), *hidden_exprs)


def extract_hidden_conversion(written_df: DataFrame) -> DataFrame:
    """Select the columns added by ``with_hidden_conversion`` and strip their prefix."""
    hidden_columns = (name for name in written_df.columns if name.startswith("_"))
    return written_df.selectExpr(
        *(f"{quote(name)} AS {quote(name[1:])}" for name in hidden_columns)
    )


def get_valid_rows(staged: DataFrame, spec: LoadSpec, *keep: str) -> DataFrame:
    """Convert staged rows and return those that are valid for loading."""
    return convert(staged, spec, *keep).filter("is_sound")


def quarantined(staged: DataFrame, spec: LoadSpec) -> DataFrame:
    """Return the staged rows that fail validation, unchanged, with an added ``problems`` column.

    Each problem is a ``(column_name, reason, raw_value)`` struct. A blank child key is also
    reported, but the row remains valid for loading because only the child is skipped.
    """
    invalid_df = _validate_rows(staged, spec, []).filter(_QUARANTINE_CONDITION)
    return invalid_df.selectExpr(
        *_staged_column_exprs(staged), f"{_validation_errors_sql(spec)} AS problems"
    )


def get_invalid_rows(converted_df: DataFrame, staged_schema: StructType) -> DataFrame:
    """Parse the rows to quarantine from ``offending_row``, avoiding a second staging table scan."""
    invalid_df = converted_df.filter("offending_row IS NOT NULL")
    return invalid_df.select(
        F.inline(
            F.array(F.from_json("offending_row", staged_schema, _LOSSLESS_JSON_OPTIONS))
        )
    )


def version_group_columns(spec: LoadSpec) -> list[str]:
    """Return the columns to group converted rows by when comparing versions."""
    if spec.options.version_order == "text":
        return [*spec.order.reports, *map(_text_column, spec.group_fields)]
    return [*spec.order.reports, *spec.version_group.names]


def version_columns(spec: LoadSpec) -> list[str]:
    """Return the columns that order converted rows by version."""
    if spec.options.version_order == "text":
        return [_text_column(field) for field in spec.version_fields]
    return [field.name for field in spec.version_fields]


def match_and_rank_columns(spec: LoadSpec) -> list[str]:
    """Return the origin, key and version columns used to join and rank converted rows."""
    return deduplicate_names(
        [
            *spec.order.origin,
            *spec.key.names,
            *version_group_columns(spec),
            *version_columns(spec),
        ]
    )


def latest_versions(df: DataFrame, spec: LoadSpec) -> DataFrame | None:
    """Return each group's max version over valid and invalid rows, or None if ungrouped."""
    if not spec.group_fields:
        return None
    return max_version(df, version_group_columns(spec), version_columns(spec))


def keep_latest(
    df: DataFrame, spec: LoadSpec, latest_df: DataFrame | None
) -> DataFrame:
    """Filter to the rows that match the ``latest_versions`` of their report."""
    if latest_df is None:
        return df
    version_cols = version_columns(spec)
    if spec.options.version_order == "text":
        df = df.dropna(subset=version_cols)
    return latest_version(df, version_group_columns(spec), version_cols, latest_df)


def _convert_rows(
    staged: DataFrame, spec: LoadSpec, keep: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    passthrough = deduplicate_names([*spec.order.origin, *keep])
    validated_df = _with_versions(
        spec.key.attach(_validate_rows(staged, spec, passthrough)), spec
    )
    invalid_sql = (
        "lacks_key" if spec.options.on_error == "fail" else "lacks_key OR has_bad_cell"
    )
    row_json = F.to_json(
        F.expr(f"struct({', '.join(_staged_column_exprs(staged))})"),
        _LOSSLESS_JSON_OPTIONS,
    )
    status_cols = {
        "is_sound": F.expr(f"NOT ({invalid_sql})"),
        "is_live": _is_live(spec),
        "offending_row": F.when(F.expr(_QUARANTINE_CONDITION), row_json),
    }
    typed_cols = [field.name for field in spec.fields]
    df = drop_zero_charges(validated_df.withColumns(status_cols), spec.fee_fields)
    return df, deduplicate_names(
        [*passthrough, *typed_cols, *match_and_rank_columns(spec), *status_cols]
    )


def _validate_rows(staged: DataFrame, spec: LoadSpec, keep: list[str]) -> DataFrame:
    keys, child_keys = _required_fields(spec)
    return apply_mapping(staged, spec.fields, keep, spec.options.day_first).selectExpr(
        "*",
        f"{_any_true_sql([field.bad_condition for field in spec.fields])} AS has_bad_cell",
        f"{_any_true_sql([_is_missing(field) for field in keys])} AS lacks_key",
        f"{_any_true_sql([_is_missing(field) for field in child_keys])} AS lacks_child_key",
    )


def _required_fields(spec: LoadSpec) -> tuple[list[Field], list[Field]]:
    """Return the document key fields and the child key fields that must not be blank."""
    if spec.options.duplicates == "keep":
        return [], []
    return spec.key_fields, [field for field in spec.child_fields if field.is_key]


def _staged_column_exprs(staged: DataFrame) -> list[str]:
    return [f"{quote(cell_column(name))} AS {quote(name)}" for name in staged.columns]


def _with_versions(mapped_df: DataFrame, spec: LoadSpec) -> DataFrame:
    if spec.options.version_order == "text":
        fields = spec.group_fields + spec.version_fields
        text_cols = {
            _text_column(field): F.rtrim(quote(field.cell)) for field in fields
        }
        return mapped_df.withColumns(text_cols) if text_cols else mapped_df
    if set(spec.version_group.columns) <= set(spec.key.columns):
        return mapped_df
    return spec.version_group.attach(mapped_df)


def _text_column(field: Field) -> str:
    return f"text_{field.name}"


def _is_live(spec: LoadSpec) -> Column:
    if not spec.kind.skips_voided or spec.state_field is None:
        return F.lit(True)
    return is_live(
        spec.state_field.cell, spec.kind.void_state, spec.options.ignore_case
    )


def _is_missing(field: Field) -> str:
    value = quote(field.name)
    return f"coalesce(rtrim({value}), '') = ''" if field.is_text else f"{value} IS NULL"


def _any_true_sql(conditions: list[str]) -> str:
    return f"({' OR '.join(conditions) or 'false'}) IS TRUE"


def _validation_errors_sql(spec: LoadSpec) -> str:
    required = [field for fields in _required_fields(spec) for field in fields]

    def build_when(condition: str, field: Field, reason: str) -> str:
        name = sql_string(field.source)
        value = quote(field.cell)
        error_struct = (
            f"struct({name} AS column_name, '{reason}' AS reason, {value} AS raw_value)"
        )
        return f"WHEN {condition} THEN {error_struct} "

    cases = []
    for field in spec.fields:
        when_invalid = (
            "" if field.is_text else build_when(field.bad_condition, field, BAD_VALUE)
        )
        when_blank = (
            build_when(_is_missing(field), field, BLANK_KEY)
            if field in required
            else ""
        )
        if when_invalid or when_blank:
            cases.append(f"CASE {when_invalid}{when_blank}END")
    null_error = (
        "CAST(NULL AS struct<column_name: string, reason: string, raw_value: string>)"
    )
    return f"array_compact(array({', '.join(cases) or null_error}))"
