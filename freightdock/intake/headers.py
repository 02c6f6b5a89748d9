"""Header parsing and profiling for delivered files."""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightdock.functions.cells import blank_to_null
from freightdock.operators.skew import max_row_per_key, skew_join
from freightdock.plans.mapping import RuleBook
from freightdock.runtime import materialise
from freightdock.sources.reports import FILE_COLUMNS, HEADER, RECORD, Reports


def unique_column_names(header: Column) -> Column:
    """Assign a unique column name to each header cell, from left to right.

    Empty cells become ``Column1``, ``Column2`` and so on. Duplicate names (case-insensitive)
    get the first available suffix of ``_1``, ``_2``, etc.
    """

    # Use a UDF: each name depends on all previous ones, which is quadratic with Spark built-ins.
    def make_unique(cells: list[str]) -> list[str]:
        assigned = {}
        empty_counter = count(1)
        suffix_counters = defaultdict(lambda: count(1))
        for cell in cells:
            name = base_name = cell or f"Column{next(empty_counter)}"
            while name.lower() in assigned:
                name = f"{base_name}_{next(suffix_counters[base_name.lower()])}"
            assigned[name.lower()] = name
        return list(assigned.values())

    def rename(headers: pa.Array) -> pa.Array:
        return pa.array(
            [cells and make_unique(cells) for cells in headers.to_pylist()],
            headers.type,
        )

    return F.arrow_udf(rename, "array<string>")(header)


def read_headers(reports: Reports, rules: RuleBook) -> DataFrame:
    """Return one row per header cell with its position, unique column name and mapping rule."""

    def with_position(rule: Column) -> Column:
        return F.struct(
            F.array_position("header", rule["key"]).alias("place"), rule["value"]
        )

    rule_positions = F.transform(
        F.map_entries(rules.first_rules_of_row()), with_position
    )
    headers = reports.headers().select(
        "file_id",
        F.arrays_zip(
            "header", unique_column_names(F.col("header")).alias("name")
        ).alias("cells"),
        F.map_from_entries(
            F.filter(rule_positions, lambda rule: rule["place"] > 0)
        ).alias("rules"),
    )
    return headers.selectExpr(
        "file_id", "rules", "posexplode(cells) AS (index, cell)"
    ).selectExpr(
        "file_id",
        "index + 1 AS position",
        "cell.header AS header_name",
        "cell.name AS column_name",
        "rules[index + 1] AS rule_id",
    )


def unmapped_names(rules: RuleBook) -> Column:
    """Return a file's distinct header names with no mapping rule, or null for an unknown source."""
    return F.array_except(
        F.array_remove("header", ""), F.map_keys(rules.first_rules_of_row())
    )


def explode_cells_by_header(
    reports: Reports, names: Column, **file_exprs: Column
) -> DataFrame:
    """Explode each line into one row per header in ``names``, with the matching ``cell``.

    If a file has none of these headers, each line yields one row with a null ``header_name``.
    """
    lines = reports.lines(columns=_first_header_positions(names), **file_exprs)
    return lines.select(
        "*", F.inline_outer("columns").alias("header_name", "index")
    ).select(
        *FILE_COLUMNS,
        *file_exprs,
        "kind",
        "header_name",
        F.get("cells", "index").alias("cell"),
    )


def unmapped_fields(reports: Reports, rules: RuleBook) -> DataFrame:
    """Return the source fields that have no mapping rule, with data volume statistics."""
    is_header = F.col("kind") == HEADER
    is_record = F.col("kind") == RECORD
    value = F.when(is_record, blank_to_null("cell"))
    return (
        explode_cells_by_header(reports, unmapped_names(rules))
        .filter("header_name IS NOT NULL")
        .groupBy("src_table", "header_name")
        .agg(
            F.count_if(is_header).alias("file_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
            F.count_if(is_record).alias("record_count"),
            F.count(value).alias("filled_cells"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def header_layouts(reports: Reports) -> DataFrame:
    """Return each source's distinct header layouts and how they differ from its baseline.

    The baseline is the layout with the most files. Ties go to the one delivered first.
    """
    layouts = materialise(
        reports.headers()
        .groupBy("src_table", "header_line")
        .agg(
            F.count("*").alias("file_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
            F.min("file_id").alias("first_file_id"),
        )
    ).filter("header_line IS NOT NULL")
    baseline = max_row_per_key(
        layouts, ["src_table"], ["file_count", F.bitwise_not("first_file_id")]
    )
    baseline = baseline.select("src_table", F.col("header_line").alias("usual_line"))
    names = reports.format.split_cells(F.col("header_line"))
    baseline_names = reports.format.split_cells(F.col("usual_line"))
    return skew_join(layouts, baseline, ["src_table"], "inner").select(
        "src_table",
        F.col("header_line").alias("header"),
        *("file_count", "first_seen", "last_seen"),
        (F.col("header_line") == F.col("usual_line")).alias("is_usual"),
        F.size(F.array_except(names, baseline_names)).alias("added_names"),
        F.size(F.array_except(baseline_names, names)).alias("removed_names"),
    )


def _first_header_positions(names: Column) -> Column:
    """Pair each of ``names`` with its first index in ``header``, avoiding a scan per name."""
    first_occurrences_sql = """transform(
        array(sort_array(transform(header, (name, index) -> struct(name AS name, index AS index)))),
        cells -> filter(cells, (cell, at) -> NOT cell.name <=> get(cells, at - 1).name))[0]"""
    requested = F.map_from_arrays(names, names)
    positions = F.map_from_entries(F.expr(first_occurrences_sql))
    merged = F.map_zip_with(
        requested, positions, lambda _, name, index: F.when(name.isNotNull(), index)
    )
    return F.map_entries(F.map_filter(merged, lambda _, index: index.isNotNull()))
