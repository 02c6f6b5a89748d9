"""Load records from accepted files into string-typed staging tables, one per source."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from freightdock.functions.literals import typed_literal, create_literal_df
from freightdock.functions.text import quote
from freightdock.intake.headers import unique_column_names
from freightdock.intake.verdicts import REFUSED_FILES, validate_lines, refused_files
from freightdock.plans.mapping import RuleBook
from freightdock.plans.run import Run
from freightdock.plans.spec import ALL_FILES, staging_columns, deduplicate_names
from freightdock.runtime import run_in_parallel
from freightdock.sources.inbox import Inbox, InboxReports
from freightdock.sources.layout import ALL_COLUMNS, Layout, partition_name_sql
from freightdock.sources.reports import RECORD, ReportError, ReportFormat, Reports
from freightdock.sources.warehouse import WHOLE_TABLE, Part, Warehouse

# Maximum columns per table. More header names than this indicates the wrong file format.
MAX_COLUMNS = 1024

# Maximum distinct columns across the sources that share a single staging write.
SHARED_COLUMNS = 128

UNSTAGED_FILES = "unstaged_files"

# Maps each source to its ``staged_columns``.
ColumnsBySource = Mapping[str, Mapping[str, str]]

# Partition column holding the 1-based position of a record's source within its write group.
_SOURCE_COLUMN = "_source"

# Short records are padded with nulls; cells beyond the last column name are dropped.
_CELLS_BY_NAME = "map_from_entries(arrays_zip(names, slice(cells, 1, size(names))))"


def staging_table_name(source: str) -> str:
    """Return the name of a source's staging table in the warehouse."""
    return f"staging_{source}"


def staged_columns(rules: RuleBook, source: str) -> dict[str, str]:
    """Return the staging column name for each of a source's mapped headers."""
    return staging_columns(list(rules.first_rules(source)), reserved=ALL_FILES.origin)


def staged_records(
    reports: Reports, rules: RuleBook, source: str, refused: DataFrame
) -> DataFrame:
    """Return a source's records with one column per mapped header, excluding ``refused`` files.

    Columns are resolved against each file's own header, so column order does not matter.
    Cells missing from short records are null, and empty cells remain empty strings.
    """
    return _mapped_records(
        reports, {source: staged_columns(rules, source)}, refused
    ).drop(_SOURCE_COLUMN)


def full_records(reports: Reports, refused: DataFrame) -> DataFrame:
    """Return records with all of their file's columns, excluding ``refused`` files.

    ``cells`` maps the file's unique column names to values, in header order. This lets files with
    any layout share one table, and rules added later can read ``cells[header]``.
    """
    records = reports.records(names=_column_names())
    accepted = records.join(refused, ["src_table", "file_id"], "left_anti")
    return accepted.selectExpr(
        "src_table", *ALL_FILES.origin, f"{_CELLS_BY_NAME} AS cells"
    )


def read_report(
    spark: SparkSession, path: str, report_format: ReportFormat = ReportFormat()
) -> DataFrame:
    """Read all columns of a report file or folder as strings. No mapping is required.

    Unlike an import, which quarantines invalid files, this raises ``ReportError`` if a record
    has too many cells or an oversized cell.
    """
    reports = InboxReports(Inbox.at(spark, path, report_format.encoding), report_format)
    header_fields = (
        reports.headers()
        .select(F.posexplode(_column_names()).alias("position", "name"))
        .groupBy("name")
        .agg(F.min("position").alias("position"))
        .orderBy("position", "name")
        .take(MAX_COLUMNS + 1)
    )
    if len(header_fields) > MAX_COLUMNS:
        raise ReportError(f"{path} has more than {MAX_COLUMNS} columns")
    columns = staging_columns(
        [row.name for row in header_fields], reserved=ALL_FILES.origin
    )

    lines = validate_lines(reports, None, names=_column_names())
    if (
        bad_row := lines.filter("is_long OR is_wide")
        .select("file_name", "line_no")
        .first()
    ):
        raise ReportError(
            f"{bad_row.file_name}, line {bad_row.line_no}: too many or too long cells"
        )
    records = lines.filter(F.col("kind") == RECORD).withColumn(
        "cells", F.expr(_CELLS_BY_NAME)
    )
    cell_exprs = (
        F.col("cells")[name].alias(column) for name, column in columns.items()
    )
    return records.select(*ALL_FILES.origin, *cell_exprs)


def stage(run: Run, reports: Reports, rules: RuleBook) -> dict[str, DataFrame]:
    """Record refused files, overwrite each source's staging table, and return the tables.

    The tables come from one partitioned write, so the job count does not grow with the number of
    sources. Multiple writes are needed only if the mapping has more than ``SHARED_COLUMNS``
    distinct headers, or column names that differ only by case.
    """
    warehouse = run.warehouse

    def write_group(sources: ColumnsBySource) -> list[Part]:
        return _write_staging(
            warehouse, _mapped_records(decoded, sources, refused), sources
        )

    with reports.decoded_once() as decoded:
        refused = run.append(REFUSED_FILES, lambda: refused_files(decoded, rules))
        tasks = [
            (f"stage {min(group)}", partial(write_group, group))
            for group in _group_compatible_sources(rules)
        ]
        run_in_parallel(warehouse.spark, [partial(run.once, *task) for task in tasks])
    return {
        source: warehouse.read(staging_table_name(source)) for source in rules.sources
    }


def stage_full_records(run: Run, reports: Reports) -> DataFrame:
    """Stage ``full_records`` for every source in ``reports`` and return the written records.

    Each source's staging table is a partition of ``all_columns``. A single write overwrites the
    partitions of all sources that have files and leaves the rest unchanged. Empty files, and files
    with too many cells in a record or an oversized cell, are recorded in ``unstaged_files``.
    """
    with reports.decoded_once() as decoded:
        refused = run.append(UNSTAGED_FILES, lambda: refused_files(decoded, None))
        stale_partitions = _source_folders(run.warehouse, decoded.headers())
        return run.replace(
            ALL_COLUMNS, partial(full_records, decoded, refused), stale_partitions
        )


def read_full_staging(warehouse: Warehouse, source: str) -> DataFrame:
    """Read one source's partition of ``all_columns`` without scanning other sources' files."""
    source_df = create_literal_df(
        warehouse.spark, [{"src_table": source}], "src_table string"
    )
    return warehouse.read(ALL_COLUMNS, _source_folders(warehouse, source_df)).drop(
        "src_table"
    )


def _mapped_records(
    reports: Reports, sources: ColumnsBySource, refused: DataFrame
) -> DataFrame:
    """Return ``staged_records`` for several sources, with nulls for columns a source lacks."""
    columns = deduplicate_names(
        [column for mapping in sources.values() for column in mapping.values()]
    )
    inverse_mappings = {
        source: dict(zip(mapping.values(), mapping))
        for source, mapping in sources.items()
    }
    headers_by_source = {
        source: list(map(mapping.get, columns))
        for source, mapping in inverse_mappings.items()
    }
    headers = typed_literal(headers_by_source, "map<string, array<string>>")[
        F.col("src_table")
    ]
    records = reports.of_sources(list(sources)).records(
        indexes=F.transform(
            headers, lambda name: F.array_position("header", name).cast("int") - 1
        ),
        source_no=F.array_position(
            typed_literal(list(sources), "array<string>"), F.col("src_table")
        ),
    )
    cell_exprs = (
        f"get(cells, indexes[{i}]) AS {quote(name)}" for i, name in enumerate(columns)
    )
    accepted = records.join(refused, ["src_table", "file_id"], "left_anti")
    return accepted.selectExpr(
        *ALL_FILES.origin, *cell_exprs, f"source_no AS {_SOURCE_COLUMN}"
    )


def _group_compatible_sources(rules: RuleBook) -> list[ColumnsBySource]:
    """Group sources that can share a schema within the column limit and without case conflicts."""
    groups, group_columns = [], set()
    for source in rules.sources:
        mapping = staged_columns(rules, source)
        group_columns.update(mapping.values())
        if not groups or len(group_columns) > min(
            SHARED_COLUMNS, len(set(map(str.lower, group_columns)))
        ):
            groups.append({})
            group_columns = set(mapping.values())
        groups[-1][source] = mapping
    return groups


def _write_staging(
    warehouse: Warehouse, records: DataFrame, sources: ColumnsBySource
) -> list[Part]:
    """Write records partitioned by source. Each partition becomes a table with its own schema."""
    written = warehouse.write(
        "staging", records, layout=Layout(_SOURCE_COLUMN, _SOURCE_COLUMN)
    )
    parts = []
    for source_no, (source, mapping) in enumerate(sources.items(), 1):
        schema = StructType(
            [records.schema[name] for name in (*ALL_FILES.origin, *mapping.values())]
        )
        folders = [name for name in written.folders if name.endswith(f"={source_no}")]
        parts.append(
            Part(staging_table_name(source), schema.json(), folders, WHOLE_TABLE)
        )
    return parts


def _source_folders(warehouse: Warehouse, sources: DataFrame) -> list[str]:
    """Return the staged partition folders that match a ``src_table`` in ``sources``."""
    if not (
        folder_rows := [{"folder": name} for name in warehouse.folders(ALL_COLUMNS)]
    ):
        return []
    folders = create_literal_df(warehouse.spark, folder_rows, "folder string")
    join_condition = F.expr(
        f"substring_index(folder, '=', -1) = {partition_name_sql('src_table')}"
    )
    matched = folders.join(
        sources.select("src_table").distinct(), join_condition, "left_semi"
    )
    return [name for (name,) in matched.collect()]


def _column_names() -> Column:
    return unique_column_names(F.col("header"))
