"""Data quality audits of staged rows, and previews of how a load will process them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightdock.functions.cells import blank_to_null, to_type
from freightdock.functions.literals import typed_literal
from freightdock.functions.text import quote
from freightdock.operators.charges import (
    drop_zero_charges,
    label_charge_types,
    unpivot_charges,
)
from freightdock.operators.conversion import apply_mapping, count_invalid_cells
from freightdock.operators.skew import skew_join, with_group_totals
from freightdock.plans.rows import (
    convert,
    keep_latest,
    latest_versions,
    version_columns,
    version_group_columns,
)
from freightdock.plans.spec import LoadSpec
from freightdock.runtime import materialise


def profile_columns(staged_df: DataFrame, spec: LoadSpec) -> DataFrame:
    """Return null, empty, invalid, valid and distinct counts and max length per mapped column.

    Cells are grouped by value first, so each distinct value is parsed only once.
    """
    fields = spec.fields
    cells = F.array(*(quote(field.source) for field in fields))
    placeholder_df = staged_df.sparkSession.range(0, len(fields), 1, 1).selectExpr(
        "int(id) AS place", "string(NULL) AS cell", "0 AS cells"
    )
    value_counts_df = (
        staged_df.select(
            F.posexplode(cells).alias("place", "cell"), F.lit(1).alias("cells")
        )
        .union(placeholder_df)
        .groupBy("place", "cell")
        .agg(F.sum("cells").alias("cells"))
    )

    quality = F.when(F.col("cell").isNull(), "null").when(
        blank_to_null("cell").isNull(), "empty"
    )
    for data_type in dict.fromkeys(
        field.data_type for field in fields if not field.is_text
    ):
        positions = [
            pos for pos, field in enumerate(fields) if field.data_type == data_type
        ]
        parsed = to_type("cell", data_type, day_first=spec.options.day_first)
        quality = quality.when(F.col("place").isin(positions) & parsed.isNull(), "bad")
    count_exprs = [
        F.expr(f"sum(if(quality = '{name}', cells, 0)) AS {name}_cells")
        for name in ("null", "empty", "bad", "good")
    ]
    profile_df = (
        value_counts_df.withColumn("quality", quality.otherwise("good"))
        .groupBy("place")
        .agg(
            *count_exprs,
            F.count("cell").alias("distinct_cells"),
            F.max(F.length("cell")).alias("max_length"),
        )
    )
    names = typed_literal([field.source for field in fields], "array<string>")
    return profile_df.select(
        names[F.col("place")].alias("column_name"), *profile_df.columns[1:]
    )


def typed_rows(staged_df: DataFrame, spec: LoadSpec) -> DataFrame:
    """Convert staged rows to the target column names and types, and add a ``bad_cells`` count.

    If a parent and a child column share a name, the child column takes precedence.
    """
    mapped_df = apply_mapping(
        staged_df, spec.fields, spec.order.origin, spec.options.day_first
    )
    field_names = {
        field.column: field.name for field in spec.parent_fields + spec.child_fields
    }
    return mapped_df.select(
        *spec.order.origin,
        *(
            F.expr(f"{quote(name)} AS {quote(column)}")
            for column, name in field_names.items()
        ),
        count_invalid_cells(spec.fields).alias("bad_cells"),
    )


def reported_charges(
    staged_df: DataFrame, charge_types_df: DataFrame, spec: LoadSpec
) -> DataFrame:
    """Unpivot non-zero fees into rows labelled by charge type, regardless of version or state."""
    fields = [*spec.key_fields, *spec.fee_fields]
    mapped_df = drop_zero_charges(
        apply_mapping(staged_df, fields, spec.order.origin), spec.fee_fields
    )
    charges_df = unpivot_charges(
        mapped_df, [*spec.order.origin, *spec.key.columns], spec.fee_fields
    )
    return label_charge_types(charges_df, charge_types_df)


def latest_rows(staged_df: DataFrame, spec: LoadSpec) -> DataFrame:
    """Return the converted rows of each document's latest version, including invalid rows."""
    latest_df = latest_versions(convert(staged_df, spec.reading_only()), spec)
    return keep_latest(convert(staged_df, spec), spec, latest_df)


def version_summary(staged_df: DataFrame, spec: LoadSpec) -> DataFrame:
    """Summarise versions per document number, flagging where string order picks the wrong one."""
    (version,) = spec.version_fields
    group_key = spec.version_group
    mapped_df = apply_mapping(
        staged_df, [*spec.group_fields, version], [], spec.options.day_first
    )
    versions_df = (
        group_key.attach(mapped_df)
        .filter(group_key.is_full())
        .groupBy(*group_key.shown(), F.col(version.name).alias("issued"))
        .agg(
            F.count("*").alias("rows"),
            F.max(F.rtrim(blank_to_null(version.cell))).alias("text"),
        )
    )
    return versions_df.groupBy(*group_key.columns).agg(
        F.sum("rows").alias("row_count"),
        F.count("issued").alias("version_count"),
        F.min("issued").alias("first_issued"),
        F.max("issued").alias("last_issued"),
        F.max("text").alias("text_max"),
        (~F.max_by("issued", "text").eqNullSafe(F.max("issued"))).alias(
            "text_order_wrong"
        ),
    )


def explain_insert(
    staged_df: DataFrame, target_df: DataFrame, spec: LoadSpec
) -> DataFrame:
    """Return an ``outcome`` for each row of one report, explaining why it is inserted or skipped.

    The outcome is the first match among ``rejected`` (invalid), ``replaced`` (not the latest
    version), ``no_state``, ``void``, ``stored``, ``repeated`` (superseded by a later line) and
    ``inserted``. Requires versions to be grouped by the full document key.
    """
    (version,), (line,), key = version_columns(spec), spec.order.columns, spec.key
    if version_group_columns(spec) != key.names:
        raise ValueError("versions must compete within the document key")
    flagged_df = staged_df.withColumn(
        "has_no_state", F.col(quote(spec.state_field.source)).isNull()
    )
    columns = [
        line,
        version,
        *key.columns,
        *key.names,
        "is_sound",
        "is_live",
        "has_no_state",
    ]
    df = materialise(convert(flagged_df, spec, "has_no_state").select(columns))
    candidate = F.when(F.expr("is_sound AND is_live"), F.struct(version, line))
    df = with_group_totals(
        df, key.names, line, latest=(F.max, version), best=(F.max, candidate)
    )
    target_keys_df = (
        key.attach(target_df)
        .select(*key.names, F.lit(True).alias("is_stored"))
        .distinct()
    )
    outcome = f"""CASE
        WHEN NOT is_sound THEN 'rejected'
        WHEN NOT {version} <=> latest THEN 'replaced'
        WHEN NOT is_live THEN if(has_no_state, 'no_state', 'void')
        WHEN is_stored THEN 'stored'
        WHEN {line} < best.{line} THEN 'repeated'
        ELSE 'inserted' END AS outcome"""
    return skew_join(df, target_keys_df, key.names, "left").selectExpr(
        line, *key.columns, outcome
    )
