"""Validation and staging queries over a data directory's ``report_files`` table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from freightdock.functions.literals import create_empty_df
from freightdock.functions.text import quote, sql_string
from freightdock.intake import archive, headers, verdicts
from freightdock.intake.staging import stage, stage_full_records, staged_columns
from freightdock.intake.totals import check_footer_totals
from freightdock.plans.mapping import filter_by_source, read_rules
from freightdock.plans.run import Run
from freightdock.runtime import new_scratch_path
from freightdock.schemas import BIGINT, INT, TEXT, build_schema
from freightdock.sources.inbox import Inbox, InboxReports, restored_inbox
from freightdock.sources.reports import ArchivedReports, ReportFormat
from freightdock.sources.tables import read_table, scan_table
from freightdock.sources.warehouse import Warehouse


def stage_reports(
    spark: SparkSession, data_dir: str, report_format: ReportFormat = ReportFormat()
) -> DataFrame:
    """Stage an inbox and return all staged records, with their cells in rule order."""
    rules = read_rules(spark, data_dir)
    run = Run(Warehouse.trial(spark, data_dir))
    with _inbox(spark, data_dir) as inbox:
        tables = stage(run, InboxReports(inbox, report_format), rules)
    schema = build_schema(
        file_id=BIGINT, line_no=INT, src_table=TEXT, cells=TEXT, null_cells=INT
    )
    source_dfs = [create_empty_df(spark, schema)]
    for source, table in tables.items():
        columns = staged_columns(rules, source)
        cells = [quote(columns[rule.src_field]) for rule in rules.of(source)]
        source_dfs.append(
            table.selectExpr(
                *("file_id", "line_no", f"{sql_string(source)} AS src_table"),
                f"array_join(array({', '.join(cells)}), '\t', '') AS cells",
                " + ".join(f"int({cell} IS NULL)" for cell in cells) + " AS null_cells",
            )
        )
    return reduce(DataFrame.union, source_dfs)


def stage_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all columns of an inbox, including unmapped ones, and return one row per cell."""
    with _inbox(spark, data_dir) as inbox:
        records = stage_full_records(
            Run(Warehouse.trial(spark, data_dir)), InboxReports(inbox)
        )
    return records.selectExpr(
        "*", "posexplode(cells) AS (index, column_name, cell)"
    ).selectExpr(
        "file_id",
        "line_no",
        "index + 1 AS position",
        "src_table",
        "column_name",
        "cell",
    )


def check_mapping(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Return files whose header is missing mapped fields, optionally filtered by source."""
    files = filter_by_source(scan_table(spark, data_dir, "report_files"), source)
    return verdicts.missing_fields(ArchivedReports(files), read_rules(spark, data_dir))


def report_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's header fields with their unique column names and mapping rules."""
    return headers.read_headers(
        _read_archive(spark, data_dir), read_rules(spark, data_dir)
    )


def report_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's validation verdict and line counts by kind."""
    return verdicts.file_verdicts(
        _read_archive(spark, data_dir), read_rules(spark, data_dir)
    ).select(
        *("file_id", "verdict", "line_count", "record_count"),
        *("empty_lines", "continuation_lines", "footer_lines"),
    )


def malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with the wrong number of cells or a cell too long for staging."""
    return verdicts.malformed_records(_read_archive(spark, data_dir))


def header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source's header layouts with its most common layout."""
    return headers.header_layouts(
        ArchivedReports(scan_table(spark, data_dir, "report_files"))
    )


def unmapped_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report fields that are dropped on import because they have no mapping rule."""
    return headers.unmapped_fields(
        _read_archive(spark, data_dir), read_rules(spark, data_dir)
    )


def footer_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each accepted file's footer total against its records."""
    return check_footer_totals(
        _read_archive(spark, data_dir), read_rules(spark, data_dir)
    )


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate deliveries, which would restore stale data if imported again."""
    return archive.redelivered_files(scan_table(spark, data_dir, "report_files"))


def transcode_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcode each inbox file to UTF-8 and return the size and digest of each copy."""
    with _inbox(spark, data_dir) as inbox:
        return archive.transcode(inbox, new_scratch_path(spark, "utf8"))


@contextmanager
def _inbox(spark: SparkSession, data_dir: str) -> Iterator[Inbox]:
    with restored_inbox(read_table(spark, data_dir, "report_files")) as folder:
        yield Inbox.at(spark, folder)


def _read_archive(spark: SparkSession, data_dir: str) -> ArchivedReports:
    return ArchivedReports(read_table(spark, data_dir, "report_files"))
