"""Poll an inbox in which new reports may overwrite existing files.

Spark's file stream source identifies files by path only, skips empty files and reads each file in
one task. Here, each poll compares the listing with the ``seen_files`` table instead. A file is a
new delivery if its path is new, or if its size or modification time differs from the last delivery
at that path.

The bytes of new deliveries are copied into the warehouse and committed together with their entries
in ``seen_files`` and the name of the run that will import them. The inbox can then change safely:
the next poll resumes an interrupted run from that copy before checking for new files.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightdock.intake.verdicts import ACCEPTED
from freightdock.maintenance.compaction import FAN_IN, compact_small_folders
from freightdock.plans.documents import KINDS
from freightdock.plans.imports import load_reports
from freightdock.plans.load import Load
from freightdock.plans.mapping import RuleBook
from freightdock.plans.outcomes import ZERO_COUNT_EXPRS, report_counts
from freightdock.plans.run import Run, is_closed
from freightdock.plans.spec import LoadOptions
from freightdock.plans.steps import CHILD_STEP, INSERT_STEP, UPDATE_STEP
from freightdock.runtime import run_in_parallel, materialise
from freightdock.sources.inbox import Inbox, InboxReports
from freightdock.sources.reports import (
    FILE_COLUMNS,
    ReportFormat,
    Reports,
    decode_splits,
)
from freightdock.sources.warehouse import WHOLE_TABLE, Part, Warehouse
from freightdock.streaming.imports import APPEND_TABLES

SEEN_FILES = "seen_files"
ARRIVED_BYTES = "arrived_bytes"
DELIVERIES = "deliveries"

_LAST_ARRIVALS_KEY = "last arrivals"
_PATH_KEY = ["inbox", "path"]
_FILE_KEY = ["src_table", "file_id"]


def import_new_files(
    inbox_dir: str,
    warehouse: Warehouse,
    rules: RuleBook,
    sources: Sequence[str] | None = None,
    *,
    report_format: ReportFormat = ReportFormat(),
    options: LoadOptions = LoadOptions(),
    merge_at: int = FAN_IN,
) -> list[Run]:
    """Import each previously unseen delivery as a separate report.

    Every delivery gets a row in ``deliveries`` with its per-path ``delivery_no``, its ``verdict``,
    the number of documents ``inserted``, ``updated`` and actually ``changed``, and the number of
    ``children`` added. Files are never moved or deleted. A file modified while being read is
    deferred to the next call. After an import, small folders are compacted in any partition that
    has ``merge_at`` folders of similar size.
    """
    import_pending = partial(
        _import_last_arrivals, warehouse, rules, report_format, options
    )
    runs = import_pending()
    inbox = Inbox.at(warehouse.spark, inbox_dir, report_format.encoding)
    new_files = _find_new_deliveries(
        inbox if sources is None else inbox.of_sources(sources), warehouse
    )
    if not new_files.isEmpty():
        _ingest_deliveries(new_files, warehouse, sources, report_format)
    if runs := runs + import_pending():
        compact_small_folders(
            warehouse, [*APPEND_TABLES, SEEN_FILES, DELIVERIES], merge_at
        )
    return runs


def _find_new_deliveries(inbox: Inbox, warehouse: Warehouse) -> DataFrame:
    if not warehouse.has(SEEN_FILES):
        return inbox.files.withColumn("delivery_no", F.lit(1).cast("long"))
    file_state = F.struct("byte_count", "modified_ns")
    latest_aggs = (
        F.max_by(file_state, "delivery_no").alias("_state"),
        F.max("delivery_no").alias("_count"),
    )
    # Force a sort-merge join: paths compress so well that Spark would broadcast even a large table.
    seen_files = (
        warehouse.read(SEEN_FILES).groupBy(*_PATH_KEY).agg(*latest_aggs).hint("merge")
    )
    return materialise(
        inbox.files.join(seen_files, _PATH_KEY, "left")
        .filter(~file_state.eqNullSafe(F.col("_state")))
        .select(*inbox.files.columns, (F.zeroifnull("_count") + 1).alias("delivery_no"))
    )


def _ingest_deliveries(
    new_files: DataFrame,
    warehouse: Warehouse,
    sources: Sequence[str] | None,
    report_format: ReportFormat,
) -> None:
    splits = InboxReports(Inbox.of_listing(new_files), report_format).splits()
    bytes_part = warehouse.write(ARRIVED_BYTES, splits, WHOLE_TABLE)
    fully_read_files = _filter_fully_read_files(
        new_files, warehouse.read_part(bytes_part)
    )
    run_name = f"run-{uuid.uuid4().hex}"
    files_part = warehouse.write(SEEN_FILES, fully_read_files.hint("rebalance"))
    manifest = {
        "run": run_name,
        "files": asdict(files_part),
        "bytes": asdict(bytes_part),
        "sources": sources,
    }
    if files_part.rows:
        warehouse.commit(
            f"arrivals for {run_name}",
            [files_part, bytes_part],
            **{_LAST_ARRIVALS_KEY: manifest},
        )


def _filter_fully_read_files(df: DataFrame, splits: DataFrame) -> DataFrame:
    """Exclude rows of files that were modified while any of their ``splits`` was being read."""
    return df.join(
        splits.filter("is_outdated").select(*_PATH_KEY), _PATH_KEY, "left_anti"
    )


def _import_last_arrivals(
    warehouse: Warehouse,
    rules: RuleBook,
    report_format: ReportFormat,
    options: LoadOptions,
) -> list[Run]:
    manifest = warehouse.facts.get(_LAST_ARRIVALS_KEY)
    if not manifest or is_closed(warehouse, manifest["run"]):
        return []
    files, splits = (
        warehouse.read_part(Part(**manifest[name])) for name in ("files", "bytes")
    )
    reports = Reports(
        lambda: decode_splits(_filter_fully_read_files(splits, splits), report_format),
        report_format,
    )
    run = Run(warehouse, manifest["run"], keep_going=False)
    sources = manifest["sources"]
    # Skip the load for document kinds with no new files.
    active_sources = (
        files.select("src_table")
        .filter(F.col("src_table").isin(*KINDS))
        .distinct()
        .collect()
    )
    idle_sources = KINDS.keys() - {source for (source,) in active_sources}
    rules = RuleBook(rule for rule in rules.rules if rule.src_table not in idle_sources)
    rejected_files, loads = load_reports(
        run, reports, rules, sources, options, file_by_file=True
    )
    run.append(DELIVERIES, lambda: _summarise_deliveries(files, rejected_files, loads))
    run.close()
    return [run]


def _summarise_deliveries(
    files: DataFrame, rejected_files: DataFrame, loads: Sequence[Load]
) -> DataFrame:
    def get_load_counts(load: Load) -> DataFrame:
        counts = report_counts(load, load.touched())
        return counts.withColumn("src_table", F.lit(load.spec.kind.source))

    verdicts = rejected_files.selectExpr(*_FILE_KEY, "verdict", *ZERO_COUNT_EXPRS)
    load_counts = run_in_parallel(
        files.sparkSession, [partial(get_load_counts, load) for load in loads]
    )
    results = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), load_counts, verdicts
    )
    metric_sql = {
        "inserted": f"sum(row_count) FILTER (WHERE step = {INSERT_STEP})",
        "updated": f"sum(row_count) FILTER (WHERE step = {UPDATE_STEP})",
        "changed": f"sum(changed_rows) FILTER (WHERE step = {UPDATE_STEP})",
        "children": f"sum(row_count) FILTER (WHERE step = {CHILD_STEP})",
    }
    metric_aggs = (F.expr(sql).alias(name) for name, sql in metric_sql.items())
    file_metrics = results.groupBy(*_FILE_KEY).agg(
        F.min("verdict").alias("verdict"), *metric_aggs
    )
    deliveries = files.select(*FILE_COLUMNS, *_PATH_KEY, "delivery_no")
    summary = deliveries.join(file_metrics.hint("merge"), _FILE_KEY, "left")
    return summary.fillna({"verdict": ACCEPTED, **dict.fromkeys(metric_sql, 0)})
