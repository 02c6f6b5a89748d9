"""End-to-end import of report files: validate, stage and load."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from freightdock.intake.staging import staged_records, staging_table_name
from freightdock.intake.verdicts import REFUSED_FILES, refused_files
from freightdock.plans.documents import KINDS
from freightdock.plans.load import Load, planned_steps, resolve_load_spec
from freightdock.plans.mapping import MappingError, RuleBook
from freightdock.plans.run import Run
from freightdock.plans.spec import ALL_FILES, FILE_BY_FILE, LoadOptions, LoadSpec
from freightdock.runtime import run_in_parallel
from freightdock.sources.inbox import Inbox, InboxReports
from freightdock.sources.reports import ReportFormat, Reports
from freightdock.sources.tables import read_mapping
from freightdock.sources.warehouse import Warehouse


def import_folder(
    spark: SparkSession,
    inbox_path: str,
    mapping_path: str,
    warehouse: str | Warehouse,
    source: str | None = None,
    *,
    report_format: ReportFormat = ReportFormat(),
    options: LoadOptions = LoadOptions(),
    file_by_file: bool = False,
    run_name: str | None = None,
) -> Run:
    """Import an inbox's files, optionally for a single source, into ``warehouse``.

    A missing inbox or an invalid mapping raises an error before anything is written.
    """
    reports = InboxReports(
        Inbox.at(spark, inbox_path, report_format.encoding), report_format
    )
    rules = RuleBook.from_table(read_mapping(spark, mapping_path))
    run = Run(
        warehouse if isinstance(warehouse, Warehouse) else Warehouse(spark, warehouse),
        run_name,
    )
    sources = None if source is None else [source]
    return import_reports(
        run, reports, rules, sources, options=options, file_by_file=file_by_file
    )


def import_reports(
    run: Run,
    reports: Reports,
    rules: RuleBook,
    sources: Sequence[str] | None = None,
    *,
    options: LoadOptions = LoadOptions(),
    file_by_file: bool = False,
) -> Run:
    """Import reports for the given sources (all by default) and close the run.

    Rejected files are recorded in ``refused_files`` before anything else is written. A source's
    accepted files are treated as a single report. With ``file_by_file``, each file is a separate
    report, applied in ``file_id`` order at no extra cost. Sources load in parallel. If a source
    has no rules, all its files are rejected and its steps report zero rows.
    """
    load_reports(
        run, reports, loading_rules(rules, sources), sources, options, file_by_file
    )
    run.close()
    return run


def loading_rules(rules: RuleBook, sources: Sequence[str] | None) -> RuleBook:
    """Return the rules for the document kinds in ``sources``, or for all kinds if it is ``None``."""
    if unknown_sources := [source for source in sources or () if source not in KINDS]:
        raise MappingError(
            f"no kind of document is called {', '.join(unknown_sources)}"
        )
    selected_sources = KINDS if sources is None else sources
    return RuleBook(rule for rule in rules.rules if rule.src_table in selected_sources)


def load_reports(
    run: Run,
    reports: Reports,
    rules: RuleBook,
    sources: Sequence[str] | None,
    options: LoadOptions,
    file_by_file: bool,
) -> tuple[DataFrame, list[Load]]:
    """Import reports and return the rejected files and the loads.

    Unlike ``import_reports``, this leaves the run open. Files are validated against all ``rules``,
    but only those of a known document kind are loaded.
    """
    reports = reports if sources is None else reports.of_sources(sources)
    order = FILE_BY_FILE if file_by_file else ALL_FILES
    specs = [
        resolve_load_spec(
            run.warehouse, KINDS[source], rules.of(source), order, options
        )
        for source in loading_rules(rules, sources).sources
    ]

    def stage_source(spec: LoadSpec) -> Load:
        staged_df = staged_records(
            decoded_reports, rules, spec.kind.source, rejected_df
        )
        return Load.of(
            run, staged_df, spec, keep_as=staging_table_name(spec.kind.source)
        )

    with reports.decoded_once() as decoded_reports:
        rejected_df = run.append(
            REFUSED_FILES, lambda: refused_files(decoded_reports, rules)
        )
        loads = run_in_parallel(
            run.warehouse.spark, [partial(stage_source, spec) for spec in specs]
        )
    run_in_parallel(run.warehouse.spark, [load.run_all for load in loads])
    for unmapped_source in set(KINDS if sources is None else sources).difference(
        rules.sources
    ):
        for planned_step in planned_steps(KINDS[unmapped_source]).values():
            run.step(planned_step, lambda: None)
    return rejected_df, loads
