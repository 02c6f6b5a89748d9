"""Merging the small folders that frequent imports leave behind.

Every append adds a folder to each partition that it touches, so without this the files of a table,
and the time to plan a scan of it, would follow the number of imports and not the size of the data.

Folders of one partition and of about one size are merged once there are ``fan_in`` of them. The
result mostly belongs to the next tier of sizes, so a row is rewritten only a few times on its way
to a full-sized folder, which is left alone. No row changes, so nothing goes into the change log.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import partial

from freightdock.runtime import run_in_parallel
from freightdock.sources.families import read_for_rewrite
from freightdock.sources.filesystem import Folder
from freightdock.sources.layout import Layout
from freightdock.sources.warehouse import WHOLE_TABLE, Part, Warehouse

FAN_IN = 8

# Folders up to TINY_BYTES share the lowest tier. Folders of FULL_BYTES or more are not compacted.
TINY_BYTES = 1 << 20
FULL_BYTES = 128 << 20


def compact_small_folders(
    warehouse: Warehouse, tables: Iterable[str], fan_in: int = FAN_IN
) -> dict[str, int]:
    """Compact eligible folders in a single commit and return the number replaced per table.

    Hidden columns, such as a row's source line, are preserved. No Spark job runs if nothing is
    eligible. Base tables and bucketed folders are never compacted.
    """
    if fan_in < 2:
        raise ValueError("it takes at least two folders to merge")
    eligible = {
        table: sizes
        for table in tables
        if (sizes := _find_folders_to_compact(warehouse, table, fan_in))
    }
    if eligible:
        writes = [
            partial(_write_compacted, warehouse, *table_and_sizes)
            for table_and_sizes in eligible.items()
        ]
        warehouse.commit(
            "merge small folders", run_in_parallel(warehouse.spark, writes)
        )
    return {table: len(sizes) for table, sizes in eligible.items()}


def rewrite_table(warehouse: Warehouse, table: str) -> None:
    """Rewrite a whole table in its layout, partitioning child rows by their parent's current month."""
    part = warehouse.write(table, warehouse.read(table), WHOLE_TABLE, in_place=True)
    warehouse.commit(f"compact {table}", [part])


def select_full_tier_folders(sizes: Mapping[str, int], fan_in: int) -> dict[str, int]:
    """Filter one partition's folder sizes to the tiers that have at least ``fan_in`` folders."""
    tiers = defaultdict(dict)
    for name, size in sizes.items():
        if size < FULL_BYTES:
            tiers[math.ceil(math.log(max(size / TINY_BYTES, 1), fan_in))][name] = size
    full_tiers = (tier for tier in tiers.values() if len(tier) >= fan_in)
    return {name: size for tier in full_tiers for name, size in tier.items()}


def _find_folders_to_compact(
    warehouse: Warehouse, table: str, fan_in: int
) -> dict[str, int]:
    spark, eligible = warehouse.spark, {}
    for folders in warehouse.plain_partitions(table):
        if len(folders) >= fan_in:
            size_lookups = [
                Folder(spark, f"{warehouse.folder}/{name}").size for name in folders
            ]
            eligible |= select_full_tier_folders(
                dict(zip(folders, run_in_parallel(spark, size_lookups))), fan_in
            )
    return eligible


def _write_compacted(
    warehouse: Warehouse, table: str, sizes: Mapping[str, int]
) -> Part:
    folders = list(sizes)
    layout = Layout.of(table, warehouse.schema(table))
    df = read_for_rewrite(warehouse, table, folders, warehouse.hidden_columns(folders))
    if not layout.sort_key:
        df = df.coalesce(sum(sizes.values()) // FULL_BYTES + 1)
    return warehouse.write(table, df, folders, in_place=True)
