"""Per-report results for a backlog, computed as if the reports had been loaded sequentially.

A backlog is loaded in a single pass that writes only the last update to each document. Counts for
the intermediate reports are derived from their rows, also for all reports at once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightdock.functions.literals import typed_literal
from freightdock.functions.messages import summary_text
from freightdock.functions.text import quote
from freightdock.operators.ordering import with_group_sequence
from freightdock.operators.skew import max_row_per_key, skew_join
from freightdock.plans.reported import ReportedRows
from freightdock.plans.run import StepResult
from freightdock.plans.spec import LoadSpec, deduplicate_names
from freightdock.plans.steps import (
    BEFORE_COLUMN,
    KEY,
    ORIGIN,
    UPDATE_STEP,
    get_recency_columns,
)
from freightdock.plans.strict import drop_rows_before_insert

# Zero-valued expressions that define the step and count columns of ``report_counts``.
ZERO_COUNT_EXPRS = ("0 AS step", "0L AS row_count", "0L AS changed_rows")


def report_results_table(source: str) -> str:
    """Return the name of the table of per-report step results for a source's strict backlog loads."""
    return f"report_results_{source}"


def build_report_results(
    load: ReportedRows,
    results: Sequence[StepResult],
    affected_rows: Mapping[int, DataFrame],
) -> DataFrame:
    """Return one row per report and step, with its counts, any ``error`` and a ``message``.

    ``results`` covers the whole backlog, and ``affected_rows`` maps each step to the rows it wrote.
    """
    report_col = load.spec.order.report
    results_schema = (
        "array<struct<step: int, table_name: string, operation: string, error: string>>"
    )
    step_columns = F.inline(
        typed_literal([asdict(result) for result in results], results_schema)
    )
    steps_df = load.rows.select(report_col).distinct().select(report_col, step_columns)
    totals = (
        F.zeroifnull(F.sum(name)).alias(name) for name in ("row_count", "changed_rows")
    )
    result_dfs = [steps_df, load.failures, report_counts(load, affected_rows)]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), result_dfs)
        .groupBy(report_col, "step")
        .agg(
            *(F.min(name).alias(name) for name in ("table_name", "operation", "error")),
            *totals,
        )
        .withColumn("message", summary_text(F.col("error")))
    )


def report_counts(
    load: ReportedRows, affected_rows: Mapping[int, DataFrame]
) -> DataFrame:
    """Return partial ``row_count`` and ``changed_rows`` values, to be summed by report and ``step``."""
    report_col = load.spec.order.report
    count_dfs = (
        (
            _update_counts(load, df)
            if step == UPDATE_STEP
            else df.selectExpr(f"{ORIGIN}.{report_col}", str(step), "1L", "1L")
        )
        for step, df in affected_rows.items()
    )
    return reduce(
        DataFrame.union,
        count_dfs,
        load.rows.limit(0).selectExpr(report_col, *ZERO_COUNT_EXPRS),
    )


def _update_counts(load: ReportedRows, matched_df: DataFrame) -> DataFrame:
    """Return partial counts of the rows matched and changed by each report.

    A key's first report is compared with the pre-update values of each matching stored row. Later
    reports are compared with the previous report for that key.
    """
    spec = load.spec
    report_col = load.spec.order.report
    key_cols = load.spec.key.names
    valid_df = load.rows_for(UPDATE_STEP).filter("is_sound")
    ranking_cols = deduplicate_names([*key_cols, *get_recency_columns(spec)])
    candidates_df = valid_df.select(
        *map(quote, ranking_cols), _comparable_update_values(spec).alias("offer")
    )
    latest_df = max_row_per_key(
        candidates_df, [*key_cols, report_col], get_recency_columns(spec)
    ).select(*key_cols, report_col, "offer")
    applicable_df = drop_rows_before_insert(
        load.for_join(latest_df), load.inserted_documents(), spec
    )
    sequenced_df = with_group_sequence(
        applicable_df, key_cols, [report_col], previous=["offer"]
    )

    stored_df = matched_df.select(
        f"{KEY}.*", _comparable_update_values(spec, f"{BEFORE_COLUMN}.").alias("found")
    )
    stored_df = load.for_join(stored_df)
    first_df = skew_join(
        stored_df, sequenced_df.filter("position = 1"), key_cols, "inner"
    )
    subsequent_df = skew_join(
        sequenced_df.filter("position > 1"),
        stored_df.groupBy(*key_cols).count(),
        key_cols,
        "inner",
    )
    group_exprs = (report_col, str(UPDATE_STEP))
    return first_df.selectExpr(*group_exprs, "1L", "if(offer <=> found, 0L, 1L)").union(
        subsequent_df.selectExpr(
            *group_exprs, "count", "if(offer <=> previous_offer, 0L, count)"
        )
    )


def _comparable_update_values(spec: LoadSpec, prefix: str = "") -> Column:
    """Pack the update columns into a struct for comparison, trimming trailing spaces from text."""
    field_exprs = (
        f"{'rtrim' if field.is_text else ''}({prefix}{quote(field.column)}) AS value_{index}"
        for index, field in enumerate(spec.update_fields)
    )
    return F.expr(f"struct({', '.join(field_exprs)})")
