"""Strict loads: an invalid value fails every step that uses its column, for that report only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightdock.functions.literals import typed_literal
from freightdock.operators.skew import skew_join
from freightdock.plans.rows import BAD_VALUE
from freightdock.plans.spec import LoadSpec
from freightdock.plans.steps import ORIGIN, get_validated_fields_by_step


def find_failed_steps(quarantine_df: DataFrame, spec: LoadSpec) -> DataFrame:
    """Return one row per report and failed ``step``, with an ``error`` listing invalid columns."""
    steps_by_column: dict[str, list[int]] = {}
    for step, fields in get_validated_fields_by_step(spec).items():
        for field in fields:
            steps_by_column.setdefault(field.source, []).append(step)
    failed_steps = typed_literal(steps_by_column, "map<string, array<int>>")[
        F.col("column_name")
    ]
    invalid_columns = F.array_join(F.sort_array(F.collect_set("column_name")), ", ")
    return (
        quarantine_df.select(*spec.order.reports, F.inline("problems"))
        .filter(F.col("reason") == BAD_VALUE)
        .withColumn("step", F.explode(failed_steps))
        .groupBy(*spec.order.reports, "step")
        .agg(F.concat(F.lit("bad cells in "), invalid_columns).alias("error"))
    )


def drop_rows_before_insert(
    df: DataFrame, inserted_df: DataFrame | None, spec: LoadSpec
) -> DataFrame:
    """Drop rows from reports that precede the report that inserted their document.

    In a sequential import, the document would not yet exist to be updated or have children added.
    """
    if inserted_df is None:
        return df
    report_col = spec.order.report
    keyed_df = spec.key.attach(inserted_df)
    first_report_df = keyed_df.groupBy(*spec.key.names).agg(
        F.min(f"{ORIGIN}.{report_col}").alias("_since")
    )
    joined_df = skew_join(df, first_report_df, spec.key.names, "left")
    return joined_df.filter(f"({report_col} < _since) IS NOT TRUE").drop("_since")
