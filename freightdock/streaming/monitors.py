"""Streaming monitoring tables: file intake, waybill states and load activity.

None of them uses a watermark, because a report can arrive months late and must still be counted.
Their state therefore grows with the number of keys and is stored in RocksDB instead of on the heap.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freightdock.changes.log import CHANGE_KEY
from freightdock.functions.time import hour_start
from freightdock.intake.verdicts import ACCEPTED, REFUSED_FILES, file_verdicts
from freightdock.plans.mapping import RuleBook
from freightdock.plans.presets import WAYBILL_UPDATE_COLUMNS, staged_waybill_spec
from freightdock.plans.rows import get_valid_rows
from freightdock.runtime import materialise
from freightdock.sources.reports import ArchivedReports, ReportFormat
from freightdock.sources.warehouse import Warehouse
from freightdock.streaming.sinks import (
    start_upsert_stream,
    last_batch_key,
    start_stream,
)

DAILY_INTAKE = "daily_intake"
WAYBILL_STATES = "waybill_states"
CHANGE_COUNTS = "change_counts"


def start_intake(
    files: DataFrame,
    warehouse: Warehouse,
    rules: RuleBook,
    *,
    report_format: ReportFormat = ReportFormat(),
    interval: str | None = None,
) -> StreamingQuery:
    """Validate incoming files, update ``daily_intake`` and record each rejected file once."""

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        if warehouse.facts.get(last_batch_key(DAILY_INTAKE)) == batch_label:
            return
        verdicts = materialise(
            file_verdicts(ArchivedReports(batch_df, report_format), rules)
        )
        is_accepted = F.col("verdict") == ACCEPTED
        metrics = verdicts.select(
            F.col("received_at").cast("date").alias("intake_day"),
            "src_table",
            F.lit(1).alias("file_count"),
            is_accepted.cast("int").alias("accepted_files"),
            (~is_accepted).cast("int").alias("refused_files"),
            F.when(is_accepted, F.col("record_count"))
            .otherwise(0)
            .alias("record_count"),
            "byte_count",
        )
        agg_funcs = dict.fromkeys(metrics.columns[2:], F.sum)
        warehouse.publish(
            batch_label,
            replace={
                DAILY_INTAKE: _merge_running_totals(
                    warehouse, DAILY_INTAKE, metrics, agg_funcs
                )
            },
            append={
                REFUSED_FILES: verdicts.filter(~is_accepted).withColumn(
                    "run_name", F.lit(batch_label)
                )
            },
            **{last_batch_key(DAILY_INTAKE): batch_label},
        )

    return start_stream(files, warehouse, DAILY_INTAKE, process_batch, interval)


def start_waybill_states(
    staged: DataFrame, warehouse: Warehouse, *, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``waybill_states``: the latest valid row per key, regardless of arrival order."""
    spec = staged_waybill_spec()
    valid_df = get_valid_rows(staged, spec).withColumn(
        "doc_state", F.rtrim("doc_state")
    )
    latest_row = F.max_by(
        F.struct("line_id", "issued_at", *WAYBILL_UPDATE_COLUMNS),
        F.struct("issued_at", "line_id"),
    )
    states = (
        valid_df.groupBy(*spec.key.shown())
        .agg(latest_row.alias("newest"), F.count("*").alias("row_count"))
        .select(*spec.key.columns, "newest.*", "row_count")
    )
    return start_upsert_stream(
        states, list(spec.key.columns), warehouse, WAYBILL_STATES, interval
    )


def start_change_counts(
    log: DataFrame, warehouse: Warehouse, *, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``change_counts``: distinct changes per hour, table and operation.

    ``dropDuplicates`` would send all duplicates of a change to one task, whereas an aggregation
    combines them before the shuffle. A change is new if it has only appeared in one batch so far.
    """
    group_keys = ("hour_start", "table_name", "operation")
    changes = (
        log.withColumns(
            {"hour_start": hour_start("changed_at"), "batch": F.current_timestamp()}
        )
        .groupBy(*CHANGE_KEY, "hour_start", "operation")
        .agg((F.min("batch") == F.max("batch")).alias("is_new"))
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        # Even a replayed batch must be evaluated so that Spark updates its state store.
        counts = materialise(
            batch_df.filter("is_new")
            .groupBy(*group_keys)
            .agg(
                F.count("*").alias("change_count"),
                F.max("change_version").alias("last_version"),
            )
        )
        if warehouse.facts.get(last_batch_key(CHANGE_COUNTS)) != batch_label:
            agg_funcs = {"change_count": F.sum, "last_version": F.max}
            totals = _merge_running_totals(warehouse, CHANGE_COUNTS, counts, agg_funcs)
            commit_metadata = {last_batch_key(CHANGE_COUNTS): batch_label}
            warehouse.publish(
                batch_label, replace={CHANGE_COUNTS: totals}, **commit_metadata
            )

    return start_stream(changes, warehouse, CHANGE_COUNTS, process_batch, interval)


def _merge_running_totals(
    warehouse: Warehouse,
    table: str,
    metrics: DataFrame,
    agg_funcs: Mapping[str, Callable],
) -> DataFrame:
    """Merge batch metrics into a table's running totals, grouping by the non-aggregated columns."""
    if warehouse.has(table):
        metrics = warehouse.read(table).unionByName(metrics)
    group_keys = [name for name in metrics.columns if name not in agg_funcs]
    return metrics.groupBy(*group_keys).agg(
        *(func(name).alias(name) for name, func in agg_funcs.items())
    )
