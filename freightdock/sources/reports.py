"""Parse report files into lines and cells.

A report is delimited text without quoting, escaping or trimming. Its first line is the header.
Spark's CSV reader is unsuitable: it cannot distinguish empty cells from missing ones, silently
truncates long records, and applies one file's header to all files.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightdock.functions.literals import typed_literal
from freightdock.runtime import cached
from freightdock.schemas import TEXT_LENGTH
from freightdock.sources.encoding import has_utf8_bom, with_decoded_text, strip_utf8_bom

FILE_COLUMNS = ("file_id", "src_table", "file_name", "received_at", "byte_count")

# Line kinds. After the header, only records carry data.
HEADER = "header"
RECORD = "record"
EMPTY = "empty"
CONTINUATION = "continuation"
FOOTER = "footer"


class ReportError(ValueError):
    """Raised when a set of report files cannot be read as delivered."""


@dataclass(frozen=True)
class ReportFormat:
    """Format options for report files.

    Each character of ``separator`` is a cell delimiter. ``encoding`` is any ASCII-compatible Java
    charset; a file that starts with a UTF-8 byte-order mark is always read as UTF-8. ``line_end``
    is the line terminator, CR or LF; the other character is removed wherever it occurs. A line that
    starts with ``footer`` ("Total") holds the report's totals.

    ``aliases`` supports files whose sender has renamed a column. For each source, it maps header
    names to canonical field names. An alias applies only if the file lacks the canonical name.
    """

    separator: str = "\t"
    encoding: str = "windows-1251"
    line_end: Literal["\r", "\n"] = "\r"
    footer: str = "Итого"
    max_cell_length: int = TEXT_LENGTH
    aliases: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.separator or not self.footer or self.line_end not in ("\r", "\n"):
            raise ValueError(
                "a report needs a separator, a footer word and CR or LF as line end"
            )

    @property
    def _separators(self) -> str:
        return re.escape(self.separator)

    def split_cells(self, line: Column) -> Column:
        pattern = (
            self._separators if len(self.separator) == 1 else f"[{self._separators}]"
        )
        return F.split(line, pattern)

    def has_wide_cell(self, line: Column) -> Column:
        """Check whether any cell in the line exceeds the staging length limit."""
        delimiters = self._separators
        limit = self.max_cell_length
        pattern = rf"\A(?:[^{delimiters}]{{0,{limit}}}+[{delimiters}])*+[^{delimiters}]{{{limit + 1}}}"
        return (F.octet_length(line) > limit) & line.rlike(pattern)

    def line_kind(self, line_no: Column, line: Column) -> Column:
        return (
            F.when(line_no == 1, HEADER)
            .when(line == "", EMPTY)
            .when(F.substring(line, 1, 1).isin(*self.separator), CONTINUATION)
            .when(line.startswith(self.footer), FOOTER)
            .when(line.isNotNull(), RECORD)
        )

    def with_text(self, df: DataFrame, output_col: str, content: Column) -> DataFrame:
        """Decode ``content`` into ``output_col`` based on ``is_utf8``; remove stray line breaks."""
        stray_break = "\n" if self.line_end == "\r" else "\r"
        decoded_df = with_decoded_text(df, output_col, content, self.encoding)
        return decoded_df.withColumn(
            output_col, F.replace(output_col, F.lit(stray_break))
        )

    def with_header(self, files: DataFrame) -> DataFrame:
        """Add the cells of ``header_line`` as ``header``, with aliases resolved."""
        files = files.withColumn("header", self.split_cells(F.col("header_line")))
        if not self.aliases:
            return files
        alias_map = typed_literal(self.aliases, "map<string, map<string, string>>")

        def resolve_alias(name: Column) -> Column:
            canonical_name = alias_map[F.col("src_table")][name]
            return F.when(
                ~F.array_contains("header", canonical_name), canonical_name
            ).otherwise(name)

        return files.withColumn("header", F.transform("header", resolve_alias))


class Reports:
    """Delivered report files in any storage. ``read_splits`` returns ``decode_splits`` output."""

    def __init__(
        self, read_splits: Callable[[], DataFrame], report_format: ReportFormat
    ) -> None:
        self.format = report_format
        self._read_splits = read_splits

    def of_sources(self, sources: Collection[str]) -> Reports:
        """Filter to files whose ``src_table`` is in ``sources``; other files are not decoded."""
        source_filter = F.col("src_table").isin(*sources)
        return Reports(lambda: self._decoded.filter(source_filter), self.format)

    @contextmanager
    def decoded_once(self) -> Iterator[Reports]:
        """Cache the reports within the context, so they are read and decoded only on first use."""
        with cached(self._decoded) as cached_df:
            yield Reports(lambda: cached_df, self.format)

    def headers(self) -> DataFrame:
        """Return one row per file with ``header_line`` and parsed ``header`` (null if no lines)."""
        first_splits_df = self._decoded.filter("lines_before = 0")
        return self.format.with_header(
            first_splits_df.select(*FILE_COLUMNS, "header_line")
        )

    def lines(self, **per_file: Column) -> DataFrame:
        """Return one row per line: the file columns, ``line_no``, ``line``, ``kind`` and ``cells``.

        A file without lines produces one row in which those four are null. ``per_file`` adds
        columns computed from the file columns and ``header``, once per split rather than per line.
        """
        file_columns = [*FILE_COLUMNS, *per_file]
        line = F.col("line")
        return (
            self.format.with_header(self._decoded)
            .select("*", *(value.alias(name) for name, value in per_file.items()))
            .selectExpr(
                *file_columns,
                "lines_before",
                "posexplode_outer(lines) AS (line_index, line)",
            )
            .filter("line IS NOT NULL OR lines_before = 0")
            .selectExpr(
                *file_columns, "int(lines_before + line_index + 1) AS line_no", "line"
            )
            .withColumn("kind", self.format.line_kind(F.col("line_no"), line))
            .withColumn("cells", self.format.split_cells(line))
        )

    def records(self, **per_file: Column) -> DataFrame:
        """Return data lines, excluding headers, empty lines, continuation lines and footers."""
        return self.lines(**per_file).filter(F.col("kind") == RECORD)

    @cached_property
    def _decoded(self) -> DataFrame:
        return self._read_splits()


class ArchivedReports(Reports):
    """Files stored as rows with the ``report_files`` schema. Reading them requires no shuffle."""

    def __init__(
        self, files: DataFrame, report_format: ReportFormat = ReportFormat()
    ) -> None:
        content = F.coalesce("file_bytes", F.lit(b""))
        splits_df = files.withColumns(
            {
                "file_bytes": content,
                "byte_count": F.length(content).cast("long"),
                "head": F.lit(None).cast("binary"),
                "lines_before": F.lit(0),
            }
        )
        super().__init__(lambda: decode_splits(splits_df, report_format), report_format)


def decode_splits(splits_df: DataFrame, report_format: ReportFormat) -> DataFrame:
    """Decode each split into the file columns, ``header_line``, ``lines_before`` and ``lines``.

    A split holds complete lines in ``file_bytes``. Splits after a file's first also carry its
    header line in ``head``. The empty string after a trailing line terminator is dropped.
    """
    raw_bytes = F.col("file_bytes")
    line_end = report_format.line_end
    leading_bytes = F.coalesce("head", raw_bytes)
    undecoded = strip_utf8_bom(leading_bytes).cast("string")
    first_line = F.substring_index(undecoded, line_end, 1).cast("binary")
    content = F.when(F.col("lines_before") == 0, strip_utf8_bom(raw_bytes)).otherwise(
        raw_bytes
    )

    decoded_df = splits_df.withColumn("is_utf8", has_utf8_bom(leading_bytes))
    decoded_df = report_format.with_text(decoded_df, "first_line", first_line)
    has_lines = (F.col("first_line") != "") | undecoded.contains(line_end)
    lines_expr = (
        "slice(pieces, 1, size(pieces) - int(element_at(pieces, -1) = '')) AS lines"
    )
    return (
        report_format.with_text(decoded_df, "text", content)
        .withColumn("header_line", F.when(has_lines, F.col("first_line")))
        .withColumn("pieces", F.split("text", line_end))
        .selectExpr(*FILE_COLUMNS, "header_line", "lines_before", lines_expr)
    )
