"""Helpers for comparing query results regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

import duckdb
from pyspark.sql import DataFrame

from freightdock.schemas import TABLES


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = collect_rows(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[dict]]:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return result.columns, [
            dict(zip(result.columns, row)) for row in result.fetchall()
        ]


def assert_same_rows(df: DataFrame, expected: Iterable[Mapping]) -> None:
    """Assert that ``df`` matches the expected rows in any order.

    Expected rows must include every column of ``df``; extra columns are ignored.
    """
    expected_rows = sorted(
        (tuple(row[name] for name in df.columns) for row in expected), key=_sort_key
    )
    actual_rows = collect_tuples(df)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{df.columns}\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and other is not None:
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-6)
    return one == other


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (value is not None, round(value, 4) if isinstance(value, float) else value)
        for value in row
    ]
