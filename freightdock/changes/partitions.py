"""Partition pruning for reading recent entries in a warehouse's change log.

The warehouse partitions the log by table and version range, so partitions can be pruned by folder
name and the latest version read from Parquet footer statistics. A log that the warehouse was
initialised from is not partitioned this way, and is filtered instead.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightdock.runtime import run_in_parallel
from freightdock.sources import layout
from freightdock.sources.warehouse import Warehouse

_CHANGE_LOG_TABLE = "change_log"


def read_latest_changes(warehouse: Warehouse) -> DataFrame:
    """Read a small subset of the change log that includes the latest write to every table."""
    unpartitioned, partitions = _index_log_folders(warehouse)
    latest_folders = [by_range[max(by_range)] for by_range in partitions.values()]
    lookup_tasks = [
        last_version(warehouse, folders).first for folders in latest_folders
    ]
    latest_dfs = (
        warehouse.read(_CHANGE_LOG_TABLE, folders).filter(
            F.col("change_version") == version
        )
        for folders, (version,) in zip(
            latest_folders, run_in_parallel(warehouse.spark, lookup_tasks)
        )
    )
    is_outdated = F.expr(layout.partition_name_sql("table_name")).isin(list(partitions))
    return reduce(
        DataFrame.union,
        latest_dfs,
        warehouse.read(_CHANGE_LOG_TABLE, unpartitioned).filter(~is_outdated),
    )


def read_changes_after(
    warehouse: Warehouse, table: str, version: int | None
) -> DataFrame:
    """Read the log folders that may contain changes to ``table`` after ``version``.

    If ``version`` is None, all of the table's version ranges are read.
    """
    unpartitioned, partitions = _index_log_folders(warehouse)
    recent_folders = [
        folder
        for range_index, folders in partitions.get(table, {}).items()
        if version is None
        or (range_index + 1) * layout.VERSIONS_PER_FOLDER > version + 1
        for folder in folders
    ]
    return warehouse.read(_CHANGE_LOG_TABLE, [*unpartitioned, *recent_folders])


def last_version(warehouse: Warehouse, folders: Sequence[str]) -> DataFrame:
    """Return the maximum version in the given partition folders, reading only Parquet footers."""
    # Aggregate pushdown needs the V2 Parquet source. A separate session leaves other scans as is.
    session = warehouse.spark.newSession()
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    paths = (f"{warehouse.folder}/{folder}" for folder in folders)
    return (
        session.read.schema("change_version bigint")
        .parquet(*paths)
        .agg(F.max("change_version"))
    )


def _index_log_folders(
    warehouse: Warehouse,
) -> tuple[list[str], dict[str, dict[int, list[str]]]]:
    """Return the unpartitioned folders, and the partitioned ones by table and version range."""
    unpartitioned = []
    partitions = defaultdict(lambda: defaultdict(list))
    for folder in warehouse.folders(_CHANGE_LOG_TABLE):
        table, _, range_index = folder.partition("/_versions=")[2].partition(".")
        (partitions[table][int(range_index)] if range_index else unpartitioned).append(
            folder
        )
    return unpartitioned, partitions
