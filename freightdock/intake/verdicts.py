"""Validate delivered files before import and report the reason and location of failures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightdock.plans.mapping import RuleBook
from freightdock.sources.reports import (
    CONTINUATION,
    EMPTY,
    FILE_COLUMNS,
    FOOTER,
    RECORD,
    Reports,
)

ACCEPTED = "accepted"
MISSING_FIELDS = "missing_fields"

REFUSED_FILES = "refused_files"


def missing_mapped_fields(rules: RuleBook) -> Column:
    """Return mapped fields missing from the header in rule order, or null for an unknown source."""
    header = F.coalesce("header", F.array())
    return F.array_except(F.map_keys(rules.first_rules_of_row()), header)


def missing_fields(reports: Reports, rules: RuleBook) -> DataFrame:
    """Return one row per file whose header is missing mapped fields, with their count and names."""
    headers = reports.headers().withColumn("absent", missing_mapped_fields(rules))
    return headers.filter(F.size("absent") > 0).select(
        *("file_id", "src_table", "file_name"),
        F.size("absent").alias("missing_count"),
        F.array_join("absent", ", ").alias("missing_fields"),
    )


def validate_lines(
    reports: Reports, rules: RuleBook | None, **file_exprs: Column
) -> DataFrame:
    """Return report lines with the validation columns required by ``aggregate_file_verdicts``.

    If ``rules`` is None, the unknown-source and missing-field checks are skipped and only the
    file structure is validated.
    """
    missing = (
        F.array().cast("array<string>")
        if rules is None
        else missing_mapped_fields(rules)
    )
    lines = reports.lines(absent=missing, header_count=F.size("header"), **file_exprs)
    is_record = F.col("kind") == RECORD
    return lines.withColumns(
        {
            "is_long": is_record & (F.size("cells") > F.col("header_count")),
            "is_wide": is_record & reports.format.has_wide_cell(F.col("line")),
        }
    )


def aggregate_file_verdicts(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per file with its ``verdict``, ``missing_fields`` and line counts by kind.

    Partial aggregation reduces each file to one row per task, so large files do not cause skew.
    """
    file_stats = lines.groupBy(*FILE_COLUMNS, "absent").agg(
        F.count("line_no").alias("line_count"),
        F.expr(f"count_if(kind = '{RECORD}') AS record_count"),
        F.expr(f"count_if(kind = '{EMPTY}') AS empty_lines"),
        F.expr(f"count_if(kind = '{CONTINUATION}') AS continuation_lines"),
        F.expr(f"count_if(kind = '{FOOTER}') AS footer_lines"),
        F.expr("min(line_no) FILTER (WHERE is_long) AS first_long_line"),
        F.expr("min(line_no) FILTER (WHERE is_wide) AS first_wide_line"),
        *extra_aggs,
    )
    verdict_sql = f"""CASE
        WHEN absent IS NULL THEN 'unknown_source'
        WHEN line_count = 0 THEN 'empty'
        WHEN size(absent) > 0 THEN '{MISSING_FIELDS}'
        WHEN first_long_line IS NOT NULL THEN 'long_record'
        WHEN first_wide_line IS NOT NULL THEN 'wide_cell'
        ELSE '{ACCEPTED}' END"""
    return file_stats.withColumn("verdict", F.expr(verdict_sql)).withColumnRenamed(
        "absent", MISSING_FIELDS
    )


def file_verdicts(reports: Reports, rules: RuleBook | None) -> DataFrame:
    """Return one row per file, where ``verdict`` is ``accepted`` or the first failed check."""
    return aggregate_file_verdicts(validate_lines(reports, rules))


def refused_files(reports: Reports, rules: RuleBook | None) -> DataFrame:
    """Return files that failed validation, with the reason and location of the failure."""
    return file_verdicts(reports, rules).filter(F.col("verdict") != ACCEPTED)


def malformed_records(reports: Reports) -> DataFrame:
    """Return records whose cell count differs from the header or that have an oversized cell."""
    records = reports.records(header_count=F.size("header"))
    is_ragged = F.size("cells") != F.col("header_count")
    cell_lengths = F.transform("cells", lambda cell: F.length(cell))
    is_oversized = F.transform(
        "cells", lambda cell: F.length(cell) > reports.format.max_cell_length
    )
    return records.filter(
        is_ragged | reports.format.has_wide_cell(F.col("line"))
    ).select(
        *("file_id", "line_no"),
        F.size("cells").alias("cell_count"),
        "header_count",
        F.array_max(cell_lengths).alias("widest_cell"),
        F.nullifzero(F.array_position(is_oversized, True))
        .cast("int")
        .alias("wide_position"),
    )
