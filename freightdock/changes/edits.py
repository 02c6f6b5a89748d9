"""Copy-on-write deletes and updates that rewrite only the affected folders."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightdock.changes.log import union_changes
from freightdock.changes.recording import (
    build_change_records,
    get_last_run_and_version,
    with_change_timestamp,
)
from freightdock.functions.messages import DELETE, UPDATE
from freightdock.functions.text import quote
from freightdock.runtime import run_in_parallel, materialise
from freightdock.sources.families import read_for_rewrite
from freightdock.sources.warehouse import FOLDER_COLUMN, Part, Warehouse

# Column that marks an edit as a delete or an update. An update row carries the new values.
OPERATION = "_operation"


def build_edits(df: DataFrame, operation: Column | str = DELETE) -> DataFrame:
    """Tag stored rows with ``operation`` and materialise them. Rows must have ``FOLDER_COLUMN``."""
    return materialise(df.withColumn(OPERATION, F.lit(operation)))


def commit_edits(
    warehouse: Warehouse,
    label: str,
    edits: Mapping[str, DataFrame],
    append: Mapping[str, DataFrame] | None = None,
    *,
    as_run: bool = False,
) -> None:
    """Apply and log ``edits``, and ``append`` rows to other tables, in one atomic commit.

    Each edited table gets its own change version, in the order given. With ``as_run``, the changes
    also get a new ``run_id``. Nothing is written if there are no rows to edit or append.
    """
    rewrite_tasks = [
        partial(_rewrite_table, warehouse, *item) for item in edits.items()
    ]
    parts = list(filter(None, run_in_parallel(warehouse.spark, rewrite_tasks)))
    to_append = {table: df for table, df in (append or {}).items() if not df.isEmpty()}
    if not parts and not to_append:
        return
    run_id, last_version = get_last_run_and_version(warehouse)
    run_id += as_run
    logs = [
        build_change_records(
            edits[part.table],
            part.table,
            F.col(OPERATION),
            version,
            run_id if as_run else None,
        )
        for version, part in enumerate(parts, last_version + 1)
    ]
    to_append |= (
        {"change_log": with_change_timestamp(union_changes(*logs))} if logs else {}
    )
    append_tasks = [partial(warehouse.write, *item) for item in to_append.items()]
    parts += run_in_parallel(warehouse.spark, append_tasks)
    warehouse.commit(
        label, parts, run_id=run_id, change_version=last_version + len(logs)
    )


def _rewrite_table(warehouse: Warehouse, table: str, edits: DataFrame) -> Part | None:
    """Rewrite the folders affected by ``edits``, or return None if there are no edits.

    Unchanged rows stay in their partitions. Only updated child rows need a parent lookup.
    """
    is_update = F.col(OPERATION) == UPDATE
    updates_by_folder = dict(
        edits.groupBy(FOLDER_COLUMN).agg(F.count_if(is_update)).collect()
    )
    if not updates_by_folder:
        return None
    folders = sorted(updates_by_folder)
    columns = warehouse.schema(table).names
    df = read_for_rewrite(warehouse, table, folders).join(
        edits, columns[0], "left_anti"
    )
    if update_count := sum(updates_by_folder.values()):
        updates_df = edits.filter(is_update).select(*map(quote, columns))
        df = df.union(warehouse.with_parent_period(table, updates_df, update_count))
    return warehouse.write(table, df, folders, in_place=not update_count)
