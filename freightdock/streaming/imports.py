"""Import report files as they arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from freightdock.intake.verdicts import REFUSED_FILES
from freightdock.maintenance.compaction import FAN_IN, compact_small_folders
from freightdock.plans.imports import import_reports
from freightdock.plans.mapping import RuleBook
from freightdock.plans.run import STEP_RESULTS, Run, is_closed
from freightdock.plans.spec import LoadOptions
from freightdock.schemas import STORED_TABLES
from freightdock.sources.reports import ArchivedReports, ReportFormat
from freightdock.sources.warehouse import Warehouse
from freightdock.streaming.sinks import start_stream

# Tables every import appends to, except quarantines: reloads need a separate folder per load.
APPEND_TABLES = (*STORED_TABLES, "change_log", STEP_RESULTS, REFUSED_FILES)


def start_imports(
    files: DataFrame,
    warehouse: Warehouse,
    rules: RuleBook,
    sources: Sequence[str] | None = None,
    *,
    report_format: ReportFormat = ReportFormat(),
    options: LoadOptions = LoadOptions(),
    interval: str | None = None,
    merge_at: int = FAN_IN,
) -> StreamingQuery:
    """Import a stream of files with the ``report_files`` schema, each as a separate report.

    Each micro-batch is imported file by file, so batch boundaries do not affect the result as long
    as files arrive in ``file_id`` order. Each is also a named run: a failed batch resumes where it
    stopped and keeps the IDs already assigned. Between batches, small folders are compacted in any
    partition that has ``merge_at`` folders of similar size.
    """

    def import_batch(batch_df: DataFrame, label: str) -> None:
        if is_closed(warehouse, label):
            return
        run = Run(warehouse, label, keep_going=False)
        reports = ArchivedReports(batch_df, report_format)
        import_reports(run, reports, rules, sources, options=options, file_by_file=True)
        compact_small_folders(warehouse, APPEND_TABLES, merge_at)

    query_name = "_".join(["imports", *(sources or [])])
    return start_stream(files, warehouse, query_name, import_batch, interval)
